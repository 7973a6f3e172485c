-- cmacgm bodies with a top-level member named coscoCntrRecordList.
SELECT DISTINCT response_id, container_number, fetched_at, body AS document
FROM tracking_responses
WHERE error IS NULL AND carrier = 'cmacgm'
  AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
      AND list_contains(json_keys(body), 'coscoCntrRecordList') ELSE false END
