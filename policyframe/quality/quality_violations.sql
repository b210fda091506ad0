-- Every failing claim under every rule that it fails.
WITH judged AS (
    SELECT unnest([
               CASE WHEN policy_id IS NULL THEN 'null_policy_id' END,
               CASE WHEN policy_type IS NULL THEN 'null_policy_type' END,
               CASE WHEN claim_amount IS NULL THEN 'null_claim_amount' END,
               CASE WHEN recovery_amount IS NULL THEN 'null_recovery_amount' END,
               CASE WHEN claim_status IS NULL THEN 'null_claim_status' END,
               CASE WHEN premium IS NULL THEN 'null_premium' END,
               CASE WHEN claim_amount < 0 THEN 'negative_claim' END,
               CASE WHEN recovery_amount < 0 THEN 'negative_recovery' END,
               CASE WHEN premium <= 0 THEN 'non_positive_premium' END,
               CASE WHEN recovery_amount > claim_amount THEN 'recovery_exceeds_claim' END,
               CASE WHEN claim_status NOT IN ('Approved', 'Pending', 'Rejected') THEN 'invalid_status' END,
               CASE WHEN rows_of_policy > 1 THEN 'duplicate_policy_id' END
           ]) AS rule_name, *
    FROM (SELECT *, count(policy_id) OVER (PARTITION BY policy_id) AS rows_of_policy FROM claims)
)
SELECT rule_name, policy_id, policy_type, claim_amount, recovery_amount, premium, claim_status,
       claim_amount - recovery_amount AS net_claim
FROM judged
WHERE rule_name IS NOT NULL
