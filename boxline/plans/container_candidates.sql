-- Every prefix paired with every n in [1, 200), n written as seven digits.
SELECT c.carrier, c.prefix, c.prefix_pos, r.n::BIGINT AS n,
       c.prefix || lpad(r.n::VARCHAR, 7, '0') AS container_number
FROM carriers c, range(1, 200) r(n)
