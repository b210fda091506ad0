-- The ten most frequent policy types, statuses and customer names.
WITH counts AS (
    SELECT 'policy_type' AS column_name, policy_type AS column_value, count(*) AS row_count FROM claims GROUP BY 2
    UNION ALL SELECT 'claim_status', claim_status, count(*) FROM claims GROUP BY 2
    UNION ALL SELECT 'customer_name', customer_name, count(*) FROM claims GROUP BY 2
)
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, column_value NULLS FIRST)::INTEGER
           AS position,
       column_value, row_count
FROM counts
QUALIFY position <= 10
