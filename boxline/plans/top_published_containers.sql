-- The ten most-published values per key, ties by value in byte order.
WITH rec AS (
  SELECT DISTINCT feed_partition, feed_offset, key, value FROM feed
  WHERE topic = 'vendors' AND key IS NOT NULL AND value IS NOT NULL
), counted AS (
  SELECT key, value, count(*) AS records FROM rec GROUP BY key, value
), ranked AS (
  SELECT key, value, records,
         row_number() OVER (PARTITION BY key ORDER BY records DESC, value COLLATE "C" ASC) AS rank
  FROM counted
)
SELECT key, rank::INTEGER AS rank, value, records FROM ranked WHERE rank <= 10
