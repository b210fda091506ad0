-- Net claims and rows per policy type, beside the premium of the whole book.
SELECT policy_type, sum(claim_amount - recovery_amount) AS total_net_claim, count(*) AS total_policies,
       (SELECT sum(premium) FROM claims) AS total_premium
FROM claims
GROUP BY policy_type
