-- Every distinct record, republished with its source position.
SELECT DISTINCT feed_partition, feed_offset, key, value FROM feed WHERE topic = 'vendors'
