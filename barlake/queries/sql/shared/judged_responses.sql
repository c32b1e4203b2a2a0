-- Distinct responses with their well-formed body, and why they are unusable.
SELECT *,
       CASE WHEN status_code IS NULL OR status_code >= 400 THEN 'API request failed'
            WHEN json_exists(doc, '$.error') THEN 'API result contains error'
            WHEN coalesce(json_array_length(doc), 0) = 0 THEN 'Invalid API response format'
            WHEN coalesce(json_array_length(doc, '$[0].priceData'), 0) = 0
                 THEN 'No price data found in API response'
       END AS error
FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM api_responses)
