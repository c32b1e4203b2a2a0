SELECT pos, row_number() OVER (ORDER BY pos) AS list_index, ticker, exchange, start_date,
       ticker IS NOT NULL AND exchange IS NOT NULL AS complete,
       complete AND row_number() OVER (PARTITION BY ticker, exchange ORDER BY pos) > 1 AS repeated,
       (regexp_full_match(start_date, '\d{4}-\d\d?-\d\d?') AND start_date NOT LIKE '0000%'
        AND TRY_CAST(start_date AS DATE) IS NOT NULL) IS true AS valid_start
FROM asset_config
