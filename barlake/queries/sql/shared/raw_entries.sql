-- The price entries of usable responses, as JSON.
SELECT request_id, ticker, exchange, fetched_at,
       unnest(items) AS entry, generate_subscripts(items, 1) - 1 AS pos
FROM (SELECT *, json_extract(doc, '$[0].priceData[*]') AS items
      FROM judged_responses WHERE error IS NULL)
