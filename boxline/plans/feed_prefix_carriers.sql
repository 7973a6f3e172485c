-- Each distinct record with the carrier owning its value's four-letter prefix.
WITH rec AS (
  SELECT DISTINCT feed_partition, feed_offset, key, value FROM feed WHERE topic = 'vendors'
)
SELECT r.feed_partition, r.feed_offset, r.key, r.value, c.carrier AS prefix_carrier,
       coalesce(r.key = c.carrier, false) AS key_agrees
FROM rec r
LEFT JOIN (SELECT DISTINCT prefix, carrier FROM carriers) c
  ON length(r.value) >= 4 AND substr(r.value, 1, 4) = c.prefix
