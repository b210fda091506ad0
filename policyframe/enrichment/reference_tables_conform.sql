-- The three lookup tables under their standard column names.
SELECT 'policy_rates' AS table_name, policy_type, rate AS rate_factor FROM policy_rates
UNION ALL BY NAME
SELECT 'claim_handlers' AS table_name, policy_type, handler_name FROM claim_handlers
UNION ALL BY NAME
SELECT 'claim_statuses' AS table_name, policy_type, status AS claim_status, claim_amount AS amount,
       status_desc AS status_description
FROM claim_statuses
