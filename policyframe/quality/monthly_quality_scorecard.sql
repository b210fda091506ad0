-- Rows failing each family of rules, per policy type and month.
WITH judged AS (
    SELECT policy_type, date_trunc('month', reported_at)::DATE AS month_start,
           policy_id IS NULL OR policy_type IS NULL OR claim_amount IS NULL OR recovery_amount IS NULL
               OR claim_status IS NULL OR premium IS NULL AS has_null,
           (claim_amount < 0 OR recovery_amount < 0 OR premium <= 0) IS TRUE AS out_of_range,
           (recovery_amount > claim_amount) IS TRUE AS over_recovered,
           (claim_status NOT IN ('Approved', 'Pending', 'Rejected')) IS TRUE AS bad_status
    FROM claims
)
SELECT policy_type, month_start, count(*) AS row_count, count(*) FILTER (has_null) AS null_rows,
       count(*) FILTER (out_of_range) AS range_rows, count(*) FILTER (over_recovered) AS recovery_rows,
       count(*) FILTER (bad_status) AS status_rows,
       count(*) FILTER (NOT (has_null OR out_of_range OR over_recovered OR bad_status)) AS clean_rows,
       clean_rows / row_count AS clean_share
FROM judged
GROUP BY policy_type, month_start
