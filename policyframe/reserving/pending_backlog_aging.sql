-- The claims that are pending after all changes, by type and by age on the day of the latest report or change.
WITH deciding AS (
    SELECT * FROM claim_changes
    WHERE policy_id IS NOT NULL AND reported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY policy_id, reported_at ORDER BY change_id DESC) = 1
), merged AS (
    SELECT * FROM claims ANTI JOIN deciding USING (policy_id, reported_at)
    UNION ALL BY NAME
    SELECT * FROM deciding WHERE change_type <> 'delete'
), pending AS (
    SELECT policy_type, claim_amount - recovery_amount AS net,
           greatest((SELECT max(reported_at) FROM claims), (SELECT max(changed_at) FROM claim_changes))::DATE
               - reported_at::DATE AS age
    FROM merged
    WHERE claim_status = 'Pending'
)
SELECT policy_type,
       CASE WHEN age < 30 THEN 0 WHEN age < 90 THEN 30 WHEN age < 180 THEN 90 WHEN age < 365 THEN 180
            WHEN age >= 365 THEN 365 END AS age_from_days,
       count(*) AS claim_count, count(*) FILTER (net > 3000) AS high_risk_count,
       coalesce(sum(net), 0) AS pending_net_claim
FROM pending
GROUP BY ALL
