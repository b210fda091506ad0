-- For every claim, the same policy's claims in the 365 days before it.
WITH numbered AS (SELECT policy_id, reported_at, claim_amount, row_number() OVER () AS claim_no FROM claims)
SELECT c.policy_id, c.reported_at, c.claim_amount,
       CASE WHEN c.policy_id IS NOT NULL AND c.reported_at IS NOT NULL THEN count(p.policy_id) END AS prior_count,
       CASE WHEN prior_count IS NOT NULL THEN coalesce(sum(p.claim_amount), 0) END AS prior_amount
FROM numbered c
LEFT JOIN claims p
       ON p.policy_id = c.policy_id
      AND p.reported_at < c.reported_at AND p.reported_at >= c.reported_at - INTERVAL 365 DAY
GROUP BY c.claim_no, c.policy_id, c.reported_at, c.claim_amount
