-- Per published key: records, redeliveries, routed, valid, well-formed, nulls.
WITH pos AS (
  SELECT feed_partition, feed_offset, any_value(key) AS key, any_value(value) AS value,
         count(*) AS deliveries
  FROM feed GROUP BY feed_partition, feed_offset
), scored AS (
  SELECT *, (SELECT sum((strpos('0123456789A?BCDEFGHIJK?LMNOPQRSTU?VWXYZ', substr(value, i + 1, 1)) - 1) * (1 << i))
             FROM range(0, 10) t(i)) AS s
  FROM pos
), flagged AS (
  SELECT key, value, deliveries,
         coalesce(starts_with(key, 'maersk'), false) AS routed,
         coalesce(length(value) >= 11
           AND strpos('0123456789A?BCDEFGHIJK?LMNOPQRSTU?VWXYZ', substr(value, 11, 1)) - 1 = (s % 11) % 10, false) AS valid,
         coalesce(regexp_full_match(value, '[A-Z]{4}[0-9]{7}'), false) AS wf
  FROM scored
)
SELECT key, count(*) AS records, sum(deliveries) - count(*) AS copies,
       count(*) FILTER (WHERE routed) AS routed, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE wf) AS well_formed, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT value) FILTER (WHERE valid) AS distinct_valid
FROM flagged GROUP BY key
