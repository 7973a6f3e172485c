-- Invocations that resend, byte for byte, a payload already posted to the same market.
WITH p AS (
  SELECT seq, market, args[1] AS payload FROM invocations
  WHERE fn = 'PostRequest' AND args IS NOT NULL AND len(args) = 1 AND args[1] IS NOT NULL
), r AS (
  SELECT seq, market,
         min(seq) OVER (PARTITION BY market, payload) AS original_seq,
         count(*) OVER (PARTITION BY market, payload ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS copies_before
  FROM p
)
SELECT seq, market, original_seq, copies_before FROM r WHERE copies_before >= 1
