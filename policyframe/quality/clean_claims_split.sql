-- Clean and quarantined rows per policy type.
WITH judged AS (
    SELECT *, (policy_id IS NOT NULL AND policy_type IS NOT NULL AND recovery_amount BETWEEN 0 AND claim_amount
               AND premium > 0 AND claim_status IN ('Approved', 'Pending', 'Rejected')) IS TRUE AS clean
    FROM claims
)
SELECT policy_type, count(*) FILTER (clean) AS clean_rows, count(*) FILTER (NOT clean) AS quarantined_rows,
       coalesce(sum(claim_amount - recovery_amount) FILTER (clean), 0) AS clean_net_claim
FROM judged
GROUP BY policy_type
