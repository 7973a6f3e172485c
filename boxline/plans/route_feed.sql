-- Records whose key starts with 'maersk' (exact, case-sensitive).
SELECT DISTINCT feed_partition, feed_offset, key, value, 'maersk' AS route
FROM feed WHERE topic = 'vendors' AND starts_with(key, 'maersk')
