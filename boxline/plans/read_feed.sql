-- One row per feed position; copies are exact.
SELECT DISTINCT feed_partition, feed_offset, key, value, published_at
FROM feed WHERE topic = 'vendors'
