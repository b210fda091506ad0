-- The totals per policy type that SQL users get from the published view.
SELECT policy_type, sum(claim_amount - recovery_amount) AS total_net_claim, count(*) AS total_policies,
       sum(sum(premium)) OVER () AS total_premium
FROM claims
GROUP BY policy_type
