-- Each policy type's claims by size category and risk status.
WITH scored AS (
    SELECT policy_type, claim_amount - recovery_amount AS net,
           CASE WHEN claim_amount >= 2000 THEN 'High' WHEN claim_amount >= 500 THEN 'Medium'
                WHEN claim_amount IS NOT NULL THEN 'Low' ELSE 'Unknown' END AS claim_category,
           CASE WHEN net > 3000 THEN 'High Risk' WHEN net > 1000 THEN 'Medium Risk'
                WHEN net IS NOT NULL THEN 'Low Risk' ELSE 'Pending' END AS policy_status,
           CASE WHEN net >= 1500 THEN 5 WHEN net >= 500 THEN 2.5 WHEN net > 0 THEN 1 ELSE 0 END AS score
    FROM claims
)
SELECT policy_type, claim_category, policy_status, count(*) AS claim_count,
       count(*) / sum(count(*)) OVER (PARTITION BY policy_type) AS type_share, avg(score) AS avg_risk_score
FROM scored
GROUP BY policy_type, claim_category, policy_status
