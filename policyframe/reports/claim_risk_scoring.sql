-- Size category, risk score and risk status of every claim.
SELECT policy_id, claim_amount, recovery_amount, claim_amount - recovery_amount AS net_claim,
       CASE WHEN claim_amount >= 2000 THEN 'High' WHEN claim_amount >= 500 THEN 'Medium'
            WHEN claim_amount IS NOT NULL THEN 'Low' ELSE 'Unknown' END AS claim_category,
       CASE WHEN net_claim >= 1500 THEN 5 WHEN net_claim >= 500 THEN 2.5
            WHEN net_claim > 0 THEN 1 ELSE 0 END::DOUBLE AS risk_score,
       CASE WHEN net_claim > 3000 THEN 'High Risk' WHEN net_claim > 1000 THEN 'Medium Risk'
            WHEN net_claim IS NOT NULL THEN 'Low Risk' ELSE 'Pending' END AS policy_status
FROM claims
