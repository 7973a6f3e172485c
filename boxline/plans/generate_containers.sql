-- Candidates below 200 whose eleventh character carries the check value.
WITH cand AS (
  SELECT c.carrier, c.prefix, c.prefix_pos, r.n::BIGINT AS n,
         c.prefix || lpad(r.n::VARCHAR, 7, '0') AS v
  FROM carriers c, range(1, 200) r(n)
), scored AS (
  SELECT *, (SELECT sum((strpos('0123456789A?BCDEFGHIJK?LMNOPQRSTU?VWXYZ', substr(v, i + 1, 1)) - 1) * (1 << i))
             FROM range(0, 10) t(i)) AS s
  FROM cand
)
SELECT carrier, prefix, prefix_pos, n, v AS container_number
FROM scored
WHERE length(v) >= 11
  AND strpos('0123456789A?BCDEFGHIJK?LMNOPQRSTU?VWXYZ', substr(v, 11, 1)) - 1 = (s % 11) % 10
