-- Distinct lookups that completed, whatever their HTTP status.
SELECT DISTINCT response_id, carrier, container_number, status, body, fetched_at
FROM tracking_responses WHERE error IS NULL
