-- cosco bodies whose JSON code is the string "200" and notFound the empty string.
SELECT DISTINCT response_id, container_number, fetched_at, body AS document
FROM tracking_responses
WHERE error IS NULL AND carrier = 'cosco'
  AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
      AND json_type(body, '$.code') = 'VARCHAR' AND json_extract_string(body, '$.code') = '200'
      AND json_type(body, '$.data.content.notFound') = 'VARCHAR'
      AND json_extract_string(body, '$.data.content.notFound') = '' ELSE false END
