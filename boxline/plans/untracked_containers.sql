-- Valid, well-formed published numbers of tracked carriers without a usable document.
WITH rec AS (
  SELECT DISTINCT feed_partition, feed_offset, value, published_at FROM feed WHERE topic = 'vendors'
), scored AS (
  SELECT *, (SELECT sum((strpos('0123456789A?BCDEFGHIJK?LMNOPQRSTU?VWXYZ', substr(value, i + 1, 1)) - 1) * (1 << i))
             FROM range(0, 10) t(i)) AS s
  FROM rec
), good AS (
  SELECT value, count(*) AS records, max(published_at) AS last_published_at FROM scored
  WHERE length(value) >= 11
    AND strpos('0123456789A?BCDEFGHIJK?LMNOPQRSTU?VWXYZ', substr(value, 11, 1)) - 1 = (s % 11) % 10
    AND regexp_full_match(value, '[A-Z]{4}[0-9]{7}')
  GROUP BY value
), cand AS (
  SELECT g.value AS container_number, c.carrier, g.records, g.last_published_at
  FROM good g JOIN (SELECT DISTINCT prefix, carrier FROM carriers) c ON substr(g.value, 1, 4) = c.prefix
  WHERE c.carrier IN ('maersk', 'cosco', 'cmacgm')
), d AS (
  SELECT DISTINCT response_id, carrier, container_number, status, body, error FROM tracking_responses
), stats AS (
  SELECT carrier, container_number, count(*) AS lookups,
         count(*) FILTER (WHERE error IS NOT NULL) AS failed,
         count(*) FILTER (WHERE coalesce((error IS NULL AND (
    (carrier = 'maersk' AND status BETWEEN 200 AND 299)
    OR (carrier = 'cosco' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
        AND json_type(body, '$.code') = 'VARCHAR' AND json_extract_string(body, '$.code') = '200'
        AND json_type(body, '$.data.content.notFound') = 'VARCHAR'
        AND json_extract_string(body, '$.data.content.notFound') = '' ELSE false END)
    OR (carrier = 'cmacgm' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
        AND list_contains(json_keys(body), 'coscoCntrRecordList') ELSE false END))), false)) AS usable
  FROM d GROUP BY carrier, container_number
)
SELECT c.container_number, c.carrier, c.records, coalesce(s.lookups, 0) AS lookups,
       coalesce(s.failed, 0) AS failed, c.last_published_at
FROM cand c LEFT JOIN stats s ON s.carrier = c.carrier AND s.container_number = c.container_number
WHERE coalesce(s.usable, 0) = 0
