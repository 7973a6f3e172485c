-- The records published for cmacgm below boundary 200.
WITH cand AS (
  SELECT c.prefix || lpad(r.n::VARCHAR, 7, '0') AS v
  FROM carriers c, range(1, 200) r(n) WHERE c.carrier = 'cmacgm'
), scored AS (
  SELECT v, (SELECT sum((strpos('0123456789A?BCDEFGHIJK?LMNOPQRSTU?VWXYZ', substr(v, i + 1, 1)) - 1) * (1 << i))
             FROM range(0, 10) t(i)) AS s
  FROM cand
)
SELECT 'cmacgm' AS key, v AS value FROM scored
WHERE strpos('0123456789A?BCDEFGHIJK?LMNOPQRSTU?VWXYZ', substr(v, 11, 1)) - 1 = (s % 11) % 10
