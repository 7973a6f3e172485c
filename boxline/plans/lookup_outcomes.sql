-- How lookups ended per carrier and UTC day.
WITH d AS (
  SELECT DISTINCT response_id, carrier, container_number, status, body, error, fetched_at
  FROM tracking_responses
), f AS (
  SELECT carrier, CAST(timezone('UTC', fetched_at) AS DATE) AS day, container_number, status, error,
         coalesce((error IS NULL AND (
    (carrier = 'maersk' AND status BETWEEN 200 AND 299)
    OR (carrier = 'cosco' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
        AND json_type(body, '$.code') = 'VARCHAR' AND json_extract_string(body, '$.code') = '200'
        AND json_type(body, '$.data.content.notFound') = 'VARCHAR'
        AND json_extract_string(body, '$.data.content.notFound') = '' ELSE false END)
    OR (carrier = 'cmacgm' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
        AND list_contains(json_keys(body), 'coscoCntrRecordList') ELSE false END))), false) AS usable
  FROM d
)
SELECT carrier, day, count(*) AS lookups, count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS status_2xx,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS status_3xx,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS status_4xx,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS status_5xx,
       count(*) FILTER (WHERE usable) AS usable,
       count(DISTINCT container_number) AS containers
FROM f GROUP BY carrier, day
