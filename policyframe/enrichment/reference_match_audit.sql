-- Rows on both sides of every key of the three lookup joins.
WITH sides AS (
    SELECT 'policy_rates' AS table_name, policy_type AS key_value, true AS is_claim FROM claims
    UNION ALL SELECT 'policy_rates', policy_type, false FROM policy_rates
    UNION ALL SELECT 'claim_handlers', policy_type, true FROM claims
    UNION ALL SELECT 'claim_handlers', policy_type, false FROM claim_handlers
    UNION ALL SELECT 'claim_statuses', claim_status, true FROM claims
    UNION ALL SELECT 'claim_statuses', status, false FROM claim_statuses
)
SELECT table_name, key_value, count(*) FILTER (is_claim) AS claim_rows,
       count(*) FILTER (NOT is_claim) AS reference_rows,
       CASE WHEN key_value IS NULL THEN 'null_key' WHEN claim_rows = 0 THEN 'unused'
            WHEN reference_rows = 0 THEN 'missing' WHEN reference_rows = 1 THEN 'single'
            ELSE 'multiplies' END AS verdict
FROM sides
GROUP BY table_name, key_value
