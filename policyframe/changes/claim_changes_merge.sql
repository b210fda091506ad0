-- The claims after the newest change of each key has replaced or removed its rows.
WITH deciding AS (
    SELECT * FROM claim_changes
    WHERE policy_id IS NOT NULL AND reported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY policy_id, reported_at ORDER BY change_id DESC) = 1
), merged AS (
    SELECT * FROM claims ANTI JOIN deciding USING (policy_id, reported_at)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, change_type, changed_at, booked_net) FROM deciding WHERE change_type <> 'delete'
)
SELECT *, claim_amount - recovery_amount AS net_claim
FROM merged
