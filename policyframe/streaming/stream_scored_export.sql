-- The scored export once all claims have arrived.
SELECT policy_id, policy_type, reported_at, claim_amount - recovery_amount AS net_claim,
       CASE WHEN net_claim > 3000 THEN 'High Risk' WHEN net_claim > 1000 THEN 'Medium Risk'
            WHEN net_claim IS NOT NULL THEN 'Low Risk' ELSE 'Pending' END AS policy_status,
       rate AS rate_factor, handler_name
FROM claims LEFT JOIN policy_rates USING (policy_type) LEFT JOIN claim_handlers USING (policy_type)
