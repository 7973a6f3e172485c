-- Usable documents of every carrier.
SELECT DISTINCT carrier, response_id, container_number, fetched_at, body AS document
FROM tracking_responses
WHERE error IS NULL AND (
  (carrier = 'maersk' AND status BETWEEN 200 AND 299)
  OR (carrier = 'cosco' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
      AND json_type(body, '$.code') = 'VARCHAR' AND json_extract_string(body, '$.code') = '200'
      AND json_type(body, '$.data.content.notFound') = 'VARCHAR'
      AND json_extract_string(body, '$.data.content.notFound') = '' ELSE false END)
  OR (carrier = 'cmacgm' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
      AND list_contains(json_keys(body), 'coscoCntrRecordList') ELSE false END))
