-- The days with over twice the claims of the same weekday in the four weeks before, and far beyond chance.
WITH days AS (
    SELECT policy_type, reported_at::DATE AS report_date, count(*) AS claim_count,
           coalesce(sum(claim_amount - recovery_amount), 0) AS total_net_claim
    FROM claims
    WHERE reported_at IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT d.*,
           coalesce(sum(e.claim_count) FILTER (d.report_date - e.report_date IN (7, 14, 21, 28)), 0) / 4 AS usual_count
    FROM days d JOIN days e ON e.policy_type IS NOT DISTINCT FROM d.policy_type AND e.report_date < d.report_date
    GROUP BY ALL
    HAVING max(d.report_date - e.report_date) >= 28
)
SELECT * FROM compared WHERE claim_count > 2 * usual_count AND claim_count - usual_count > 6 * sqrt(usual_count + 1)
