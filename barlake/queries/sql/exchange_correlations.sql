SELECT ticker, a.exchange AS exchange_a, b.exchange AS exchange_b, count(*) AS shared_returns,
       CASE WHEN count(DISTINCT a.minute_return) > 1 AND count(DISTINCT b.minute_return) > 1
            THEN corr(a.minute_return, b.minute_return) END AS correlation
FROM bar_returns a JOIN bar_returns b USING (ticker, ts)
WHERE a.exchange < b.exchange AND a.minute_return IS NOT NULL AND b.minute_return IS NOT NULL
GROUP BY ticker, a.exchange, b.exchange
HAVING count(*) >= 10
