-- Totals per customer, with ASCII case and surplus spaces ignored.
WITH keyed AS (
    SELECT *, translate(regexp_replace(trim(customer_name, ' '), ' +', ' ', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS customer_key
    FROM claims
)
SELECT customer_key, count(*) AS claim_count, count(DISTINCT policy_id) AS policy_count,
       sum(claim_amount - recovery_amount) AS total_net_claim, max(claim_amount) AS largest_claim
FROM keyed
WHERE customer_key NOT IN ('', 'unknown')
GROUP BY customer_key
