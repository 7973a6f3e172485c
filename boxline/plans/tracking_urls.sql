-- Distinct feed values with the carrier of their prefix and the lookup URL.
WITH v AS (SELECT DISTINCT value FROM feed WHERE value IS NOT NULL)
SELECT v.value AS container_number, c.carrier, c.prefix, c.endpoint || v.value AS url
FROM v JOIN (SELECT DISTINCT prefix, carrier, endpoint FROM carriers) c
  ON length(v.value) >= 4 AND substr(v.value, 1, 4) = c.prefix
