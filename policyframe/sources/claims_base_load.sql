-- Every claim with its net amount.
SELECT *, claim_amount - recovery_amount AS net_claim
FROM claims
