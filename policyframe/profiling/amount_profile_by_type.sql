-- Exact statistics of every money column per policy type.
WITH cells AS (
    SELECT policy_type, unnest(['claim_amount', 'recovery_amount', 'premium', 'net_claim']) AS column_name,
           unnest([claim_amount, recovery_amount, premium, claim_amount - recovery_amount]) AS value
    FROM claims
), placed AS (
    SELECT *, count(value) OVER (PARTITION BY policy_type, column_name ORDER BY value) AS at_or_below,
           count(value) OVER (PARTITION BY policy_type, column_name) AS n
    FROM cells
)
SELECT policy_type, column_name, count(*) - count(value) AS null_count, count(value) AS value_count,
       min(value) AS min_value,
       min(value) FILTER (100 * at_or_below >= 25 * n) AS p25,
       min(value) FILTER (100 * at_or_below >= 50 * n) AS p50,
       min(value) FILTER (100 * at_or_below >= 75 * n) AS p75,
       min(value) FILTER (100 * at_or_below >= 99 * n) AS p99,
       max(value) AS max_value, avg(value) AS mean, stddev_samp(value) AS stddev
FROM placed
GROUP BY policy_type, column_name
