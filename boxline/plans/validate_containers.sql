-- Check-digit validity and shape of every distinct record's value.
WITH rec AS (
  SELECT DISTINCT feed_partition, feed_offset, value FROM feed WHERE topic = 'vendors'
), scored AS (
  SELECT *, (SELECT sum((strpos('0123456789A?BCDEFGHIJK?LMNOPQRSTU?VWXYZ', substr(value, i + 1, 1)) - 1) * (1 << i))
             FROM range(0, 10) t(i)) AS s
  FROM rec
)
SELECT feed_partition, feed_offset, value,
       coalesce(length(value) >= 11
         AND strpos('0123456789A?BCDEFGHIJK?LMNOPQRSTU?VWXYZ', substr(value, 11, 1)) - 1 = (s % 11) % 10, false) AS is_valid,
       coalesce(regexp_full_match(value, '[A-Z]{4}[0-9]{7}'), false) AS well_formed
FROM scored
