SELECT request_id, error IS NULL AS usable, error,
       CASE WHEN json_type(doc, '$.error') = 'VARCHAR' THEN doc ->> 'error' END AS detail,
       CASE WHEN usable THEN json_array_length(doc, '$[0].priceData') ELSE 0 END::BIGINT AS entries,
       CASE WHEN usable THEN json_array_length(doc) - 1 ELSE 0 END::INT AS ignored_envelopes
FROM judged_responses
