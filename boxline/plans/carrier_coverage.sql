-- Per carrier: distinct valid, well-formed published numbers and how many have a usable document.
WITH rec AS (
  SELECT DISTINCT feed_partition, feed_offset, value FROM feed WHERE topic = 'vendors'
), scored AS (
  SELECT *, (SELECT sum((strpos('0123456789A?BCDEFGHIJK?LMNOPQRSTU?VWXYZ', substr(value, i + 1, 1)) - 1) * (1 << i))
             FROM range(0, 10) t(i)) AS s
  FROM rec
), good AS (
  SELECT DISTINCT value FROM scored
  WHERE length(value) >= 11
    AND strpos('0123456789A?BCDEFGHIJK?LMNOPQRSTU?VWXYZ', substr(value, 11, 1)) - 1 = (s % 11) % 10
    AND regexp_full_match(value, '[A-Z]{4}[0-9]{7}')
), numbers AS (
  SELECT c.carrier, g.value AS container_number
  FROM good g JOIN (SELECT DISTINCT prefix, carrier FROM carriers) c ON substr(g.value, 1, 4) = c.prefix
), docs AS (
  SELECT carrier, container_number, max(fetched_at) AS last_doc
  FROM tracking_responses
  WHERE error IS NULL AND (
    (carrier = 'maersk' AND status BETWEEN 200 AND 299)
    OR (carrier = 'cosco' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
        AND json_type(body, '$.code') = 'VARCHAR' AND json_extract_string(body, '$.code') = '200'
        AND json_type(body, '$.data.content.notFound') = 'VARCHAR'
        AND json_extract_string(body, '$.data.content.notFound') = '' ELSE false END)
    OR (carrier = 'cmacgm' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
        AND list_contains(json_keys(body), 'coscoCntrRecordList') ELSE false END))
  GROUP BY carrier, container_number
)
SELECT n.carrier, count(*) AS numbers, count(d.last_doc) AS documented,
       count(d.last_doc)::DOUBLE / count(*) AS coverage, max(d.last_doc) AS newest_document_at
FROM numbers n LEFT JOIN docs d ON d.carrier = n.carrier AND d.container_number = n.container_number
GROUP BY n.carrier
