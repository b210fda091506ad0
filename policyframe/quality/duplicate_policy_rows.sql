-- The claims whose policy id is on more than one row.
SELECT policy_id, policy_type, claim_amount, recovery_amount, premium, claim_status,
       claim_amount - recovery_amount AS net_claim
FROM claims
WHERE policy_id IN (SELECT policy_id FROM claims GROUP BY policy_id HAVING count(*) > 1)
