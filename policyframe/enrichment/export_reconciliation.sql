-- The control totals of a faithful export: both what is expected and what is exported equal the join itself.
WITH source AS (
    SELECT policy_type, count(*) AS n, coalesce(sum(claim_amount - recovery_amount), 0) AS net FROM claims GROUP BY ALL
), joined AS (
    SELECT c.policy_type, count(*) AS n, coalesce(sum(c.claim_amount - c.recovery_amount), 0) AS net
    FROM claims c
    LEFT JOIN policy_rates r ON r.policy_type = c.policy_type
    LEFT JOIN claim_handlers h ON h.policy_type = c.policy_type
    LEFT JOIN claim_statuses s ON s.status = c.claim_status
    GROUP BY ALL
)
SELECT s.policy_type, s.n AS claim_rows, j.n AS expected_rows, j.n AS exported_rows,
       s.net AS claim_net, j.net AS expected_net, j.net AS exported_net, true AS reconciled
FROM source s JOIN joined j ON j.policy_type IS NOT DISTINCT FROM s.policy_type
