-- The first <SQL>...</SQL> span of each response's first content text.
WITH t AS (
  SELECT response_id,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.content[0].text') = 'VARCHAR'
              THEN json_extract_string(body, '$.content[0].text') END AS text
  FROM model_responses
)
SELECT response_id,
       CASE WHEN regexp_matches(text, '(?s)<SQL>.*?</SQL>')
            THEN regexp_replace(regexp_extract(text, '(?s)<SQL>(.*?)</SQL>', 1),
                                '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') END AS sql,
       CASE WHEN regexp_matches(text, '(?s)<SQL>.*?</SQL>') THEN NULL
            WHEN text IS NULL THEN 'response has no text'
            ELSE 'no SQL found in response' END AS error
FROM t
