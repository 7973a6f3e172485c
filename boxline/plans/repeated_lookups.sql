-- Numbers looked up at least twice per carrier.
WITH d AS (
  SELECT DISTINCT response_id, carrier, container_number, status, body, error, fetched_at
  FROM tracking_responses
)
SELECT carrier, container_number, count(*) AS lookups,
       count(*) FILTER (WHERE coalesce((error IS NULL AND (
    (carrier = 'maersk' AND status BETWEEN 200 AND 299)
    OR (carrier = 'cosco' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
        AND json_type(body, '$.code') = 'VARCHAR' AND json_extract_string(body, '$.code') = '200'
        AND json_type(body, '$.data.content.notFound') = 'VARCHAR'
        AND json_extract_string(body, '$.data.content.notFound') = '' ELSE false END)
    OR (carrier = 'cmacgm' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
        AND list_contains(json_keys(body), 'coscoCntrRecordList') ELSE false END))), false)) AS usable,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM d GROUP BY carrier, container_number HAVING count(*) >= 2
