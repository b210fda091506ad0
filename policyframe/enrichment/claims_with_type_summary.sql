-- Every claim beside its type's total net claim and average claim.
WITH summary AS (
    SELECT policy_type, sum(claim_amount - recovery_amount) AS total_net_claim, avg(claim_amount) AS avg_claim
    FROM claims
    GROUP BY policy_type
)
SELECT policy_type, claim_amount, total_net_claim, avg_claim
FROM claims LEFT JOIN summary USING (policy_type)
