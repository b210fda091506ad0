-- How the periods in each status ended, and their mean length in days.
WITH changes AS (
    SELECT DISTINCT policy_id, reported_at, change_id, changed_at, claim_status, change_type = 'delete' AS deletes
    FROM claim_changes
    WHERE policy_id IS NOT NULL AND reported_at IS NOT NULL
), turns AS (
    SELECT * FROM changes
    WINDOW in_order AS (PARTITION BY policy_id, reported_at ORDER BY change_id)
    QUALIFY deletes OR lag(deletes, 1, true) OVER in_order
         OR claim_status IS DISTINCT FROM lag(claim_status) OVER in_order
), periods AS (
    SELECT claim_status AS from_status,
           CASE lead(deletes) OVER in_order WHEN true THEN 'deleted' WHEN false THEN 'changed'
                ELSE 'open' END AS ending,
           lead(CASE WHEN NOT deletes THEN claim_status END) OVER in_order AS to_status,
           (epoch_us(lead(changed_at) OVER in_order) - epoch_us(changed_at)) / 86400e6 AS days
    FROM turns
    WINDOW in_order AS (PARTITION BY policy_id, reported_at ORDER BY change_id)
    QUALIFY NOT deletes
)
SELECT from_status, ending, to_status, count(*) AS period_count, avg(days) AS avg_days FROM periods GROUP BY ALL
