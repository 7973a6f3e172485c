-- maersk bodies of 2xx lookups, unparsed.
SELECT DISTINCT response_id, container_number, fetched_at, body AS document
FROM tracking_responses
WHERE error IS NULL AND carrier = 'maersk' AND status BETWEEN 200 AND 299
