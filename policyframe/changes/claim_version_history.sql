-- Each claim as loaded and after each change, valid until the next change.
WITH effective AS (
    SELECT * REPLACE (
        greatest(reported_at, max(changed_at) OVER (PARTITION BY policy_id, reported_at ORDER BY change_id)) AS changed_at
    )
    FROM (SELECT DISTINCT * FROM claim_changes WHERE policy_id IS NOT NULL AND reported_at IS NOT NULL)
), changes AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY policy_id, reported_at ORDER BY change_id) AS next_changed_at
    FROM effective
), first_changes AS (
    SELECT policy_id, reported_at, arg_min(changed_at, change_id) AS changed_at FROM changes GROUP BY ALL
)
SELECT policy_id, reported_at, change_id, changed_at AS valid_from, next_changed_at AS valid_to, policy_type,
       customer_name, claim_amount, recovery_amount, premium, claim_status, claim_amount - recovery_amount AS net_claim
FROM changes
WHERE change_type <> 'delete'
UNION ALL
SELECT policy_id, reported_at, NULL, reported_at, changed_at, policy_type,
       customer_name, claim_amount, recovery_amount, premium, claim_status, claim_amount - recovery_amount
FROM claims LEFT JOIN first_changes USING (policy_id, reported_at)
