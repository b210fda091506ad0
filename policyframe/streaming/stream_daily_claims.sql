-- The volume per day and policy type once all claims have arrived.
SELECT reported_at::DATE AS report_date, policy_type, count(*) AS claim_count,
       count(*) FILTER (claim_amount - recovery_amount > 3000) AS high_risk_count,
       sum(claim_amount - recovery_amount) AS total_net_claim
FROM claims
WHERE reported_at IS NOT NULL
GROUP BY report_date, policy_type
