-- Reports that follow the last report of the same policy and amount within 30 days.
WITH reports AS (
    SELECT DISTINCT policy_id, claim_amount, reported_at
    FROM claims
    WHERE policy_id IS NOT NULL AND claim_amount IS NOT NULL AND reported_at IS NOT NULL
)
SELECT *, lag(reported_at) OVER (PARTITION BY policy_id, claim_amount ORDER BY reported_at)
              AS previous_reported_at
FROM reports
QUALIFY reported_at <= previous_reported_at + INTERVAL 30 DAY
