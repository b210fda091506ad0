-- Net claims per type and month, with the change from the month before and the running total.
WITH months AS (
    SELECT policy_type, date_trunc('month', reported_at)::DATE AS month_start, count(*) AS claim_count,
           coalesce(sum(claim_amount - recovery_amount), 0) AS total_net_claim
    FROM claims
    WHERE reported_at IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.total_net_claim - earlier.total_net_claim AS net_change,
       sum(m.total_net_claim) OVER (PARTITION BY m.policy_type ORDER BY m.month_start) AS running_net_claim
FROM months m
LEFT JOIN months earlier
       ON earlier.policy_type IS NOT DISTINCT FROM m.policy_type
      AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
