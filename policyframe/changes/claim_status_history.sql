-- The periods that each claim spent in each status.
WITH changes AS (
    SELECT DISTINCT policy_id, reported_at, change_id, changed_at, claim_status, change_type = 'delete' AS deletes
    FROM claim_changes
    WHERE policy_id IS NOT NULL AND reported_at IS NOT NULL
), turns AS (
    SELECT * FROM changes
    WINDOW in_order AS (PARTITION BY policy_id, reported_at ORDER BY change_id)
    QUALIFY deletes OR lag(deletes, 1, true) OVER in_order
         OR claim_status IS DISTINCT FROM lag(claim_status) OVER in_order
)
SELECT policy_id, reported_at, count(*) FILTER (NOT deletes) OVER in_order::INTEGER AS period_no, claim_status,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM turns
WINDOW in_order AS (PARTITION BY policy_id, reported_at ORDER BY change_id)
QUALIFY NOT deletes
