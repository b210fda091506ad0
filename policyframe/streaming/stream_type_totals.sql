-- The totals per policy type once all claims have arrived.
SELECT policy_type, count(*) AS total_policies, sum(claim_amount - recovery_amount) AS total_net_claim,
       sum(premium) AS total_premium, max(claim_amount) AS largest_claim
FROM claims
GROUP BY policy_type
