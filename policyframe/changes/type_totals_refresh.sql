-- Totals per policy type, recounted in full before and after the changes.
WITH deciding AS (
    SELECT * FROM claim_changes
    WHERE policy_id IS NOT NULL AND reported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY policy_id, reported_at ORDER BY change_id DESC) = 1
), states AS (
    SELECT false AS is_new, policy_type, claim_amount - recovery_amount AS net FROM claims
    UNION ALL
    SELECT true, policy_type, claim_amount - recovery_amount
    FROM claims ANTI JOIN deciding USING (policy_id, reported_at)
    UNION ALL
    SELECT true, policy_type, claim_amount - recovery_amount FROM deciding WHERE change_type <> 'delete'
)
SELECT policy_type, count(*) FILTER (NOT is_new) AS old_policies, count(*) FILTER (is_new) AS new_policies,
       coalesce(sum(net) FILTER (NOT is_new), 0) AS old_net_claim,
       coalesce(sum(net) FILTER (is_new), 0) AS new_net_claim
FROM states
GROUP BY policy_type
