-- The cells of the status table's pivot: every type with every status.
WITH cells AS (
    SELECT policy_type, unnest((SELECT list(DISTINCT status) FROM claim_statuses)) AS claim_status
    FROM (SELECT DISTINCT policy_type FROM claim_statuses)
)
SELECT cells.*, coalesce(sum(s.claim_amount), 0) AS amount
FROM cells
LEFT JOIN claim_statuses s
       ON s.policy_type IS NOT DISTINCT FROM cells.policy_type AND s.status IS NOT DISTINCT FROM cells.claim_status
GROUP BY ALL
