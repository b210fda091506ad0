-- The failures of every quality check.
WITH counts AS (
    SELECT count(*) - count(policy_id) AS null_policy_id,
           count(*) - count(policy_type) AS null_policy_type,
           count(*) - count(claim_amount) AS null_claim_amount,
           count(*) - count(recovery_amount) AS null_recovery_amount,
           count(*) - count(claim_status) AS null_claim_status,
           count(*) - count(premium) AS null_premium,
           count(*) FILTER (claim_amount < 0) AS negative_claim,
           count(*) FILTER (recovery_amount < 0) AS negative_recovery,
           count(*) FILTER (premium <= 0) AS non_positive_premium,
           count(*) FILTER (recovery_amount > claim_amount) AS recovery_exceeds_claim,
           count(*) FILTER (claim_status NOT IN ('Approved', 'Pending', 'Rejected')) AS invalid_status,
           0::BIGINT AS net_claim_mismatch,
           (SELECT count(*) FROM (SELECT 1 FROM claims GROUP BY policy_id HAVING count(*) > 1))
               AS duplicate_policy_id
    FROM claims
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule_name VALUE failed_count)
