-- Rows, nulls and distinct values of every claims column.
WITH base AS (
    SELECT *, claim_amount - recovery_amount AS net_claim FROM claims
), counts AS (
    SELECT {'rows': count(*), 'filled': count(COLUMNS(*)), 'values': count(DISTINCT COLUMNS(*))} AS '\0' FROM base
), layout (position, column_name, data_type) AS (
    VALUES (1, 'policy_id', 'bigint'), (2, 'policy_type', 'string'), (3, 'customer_name', 'string'),
           (4, 'claim_amount', 'decimal(12,2)'), (5, 'recovery_amount', 'decimal(12,2)'),
           (6, 'premium', 'decimal(12,2)'), (7, 'claim_status', 'string'), (8, 'reported_at', 'timestamp_ntz'),
           (9, 'net_claim', 'decimal(13,2)')
)
SELECT layout.*, n['rows'] AS row_count, n['rows'] - n['filled'] AS null_count, n['values'] AS distinct_count
FROM layout JOIN (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE n) USING (column_name)
