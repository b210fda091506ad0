-- The most recently reported row of each policy.
SELECT *, count(*) OVER (PARTITION BY policy_id) AS row_count
FROM claims
WHERE policy_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY policy_id
    ORDER BY reported_at DESC NULLS LAST, claim_amount DESC NULLS LAST, recovery_amount DESC NULLS LAST,
             premium DESC NULLS LAST, claim_status DESC NULLS LAST, policy_type DESC NULLS LAST,
             customer_name DESC NULLS LAST
) = 1
