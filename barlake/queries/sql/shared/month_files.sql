-- Listed Parquet files whose four nearest folders spell an asset-month.
SELECT * EXCLUDE (names), names[1] AS ticker, names[2] AS exchange,
       TRY_CAST(names[3] AS INT) AS year, TRY_CAST(names[4] AS INT) AS month
FROM (SELECT *,
             [CASE WHEN starts_with(part[1], part[2]) THEN url_decode(part[1][len(part[2]) + 1:])
                   ELSE part[1] END
              FOR part IN list_zip(string_split(path, '/')[-5:-2],
                                   ['ticker=', 'exchange=', 'year=', 'month='])] AS names
      FROM file_listing
      WHERE ends_with(path, '.parquet') AND len(string_split(path, '/')) >= 5)
WHERE regexp_full_match(names[3], '\d{1,4}') AND regexp_full_match(names[4], '\d{1,4}')
