-- One customer's claims of the same type and amount on two policies within 30 days.
SELECT DISTINCT customer_name, policy_type, claim_amount,
       a.policy_id AS policy_id_a, a.reported_at AS reported_at_a,
       b.policy_id AS policy_id_b, b.reported_at AS reported_at_b
FROM claims a JOIN claims b USING (customer_name, policy_type, claim_amount)
WHERE customer_name NOT IN ('', 'UNKNOWN') AND a.policy_id < b.policy_id
  AND b.reported_at BETWEEN a.reported_at - INTERVAL 30 DAY AND a.reported_at + INTERVAL 30 DAY
