-- The outcome of every extract line, with typed values for the lines that load.
WITH split AS (
    SELECT line_id, [NULLIF(trim(field, ' '), '') FOR field IN string_split(raw_line, '|')] AS f
    FROM claim_extract
), judged AS (
    SELECT line_id, f,
           CASE
               WHEN f[1] = 'policy_id' THEN 'header'
               WHEN len(f) <> 8 THEN 'field_count'
               WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
               WHEN NOT regexp_full_match(f[4], '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                 OR NOT regexp_full_match(f[5], '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                 OR NOT regexp_full_match(f[6], '-?[0-9]{1,10}(\.[0-9]{1,2})?') THEN 'bad_amount'
               WHEN f[8] IS NULL THEN 'loaded'
               WHEN NOT regexp_full_match(f[8], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 OR f[8] LIKE '0000%' OR TRY_CAST(f[8] AS TIMESTAMP) IS NULL THEN 'bad_time'
               ELSE 'loaded'
           END AS outcome
    FROM split
), kept AS (
    SELECT line_id, outcome, CASE WHEN outcome = 'loaded' THEN f END AS f FROM judged
)
SELECT line_id, outcome, f[1]::BIGINT AS policy_id, f[2] AS policy_type, f[3] AS customer_name,
       f[4]::DECIMAL(12, 2) AS claim_amount, f[5]::DECIMAL(12, 2) AS recovery_amount,
       f[6]::DECIMAL(12, 2) AS premium, f[7] AS claim_status, f[8]::TIMESTAMP AS reported_at,
       claim_amount - recovery_amount AS net_claim
FROM kept
