-- The risk score of every claim.
SELECT policy_id, claim_amount, recovery_amount,
       CASE WHEN claim_amount - recovery_amount >= 1500 THEN 5 WHEN claim_amount - recovery_amount >= 500 THEN 2.5
            WHEN claim_amount > recovery_amount THEN 1 ELSE 0 END::DOUBLE AS score
FROM claims
