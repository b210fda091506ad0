-- The largest gap between the distributions of a type's amounts in consecutive years.
WITH dated AS (
    SELECT policy_type, year(reported_at) AS year, claim_amount
    FROM claims
    WHERE claim_amount IS NOT NULL AND reported_at IS NOT NULL
), compared AS (
    SELECT y.policy_type, y.year::INTEGER AS report_year, d.claim_amount, d.year = y.year AS newer
    FROM (SELECT DISTINCT policy_type, year FROM dated) y
    JOIN dated d ON d.policy_type IS NOT DISTINCT FROM y.policy_type AND d.year BETWEEN y.year - 1 AND y.year
), gaps AS (
    SELECT *, abs(count(*) FILTER (newer) OVER up_to / count(*) FILTER (newer) OVER both_years
                  - count(*) FILTER (NOT newer) OVER up_to
                    / nullif(count(*) FILTER (NOT newer) OVER both_years, 0)) AS gap
    FROM compared
    WINDOW both_years AS (PARTITION BY policy_type, report_year),
           up_to AS (PARTITION BY policy_type, report_year ORDER BY claim_amount)
)
SELECT policy_type, report_year, count(*) FILTER (newer) AS claim_count,
       count(*) FILTER (NOT newer) AS previous_count, avg(claim_amount) FILTER (newer) AS avg_claim,
       avg(claim_amount) FILTER (NOT newer) AS previous_avg_claim, max(gap) AS drift
FROM gaps
GROUP BY policy_type, report_year
HAVING previous_count > 0
