-- Claims with a recovery above the claim or a status that is not allowed.
SELECT policy_id, policy_type, claim_amount, recovery_amount, claim_status,
       claim_amount - recovery_amount AS net_claim
FROM claims
WHERE recovery_amount > claim_amount OR claim_status NOT IN ('Approved', 'Pending', 'Rejected')
