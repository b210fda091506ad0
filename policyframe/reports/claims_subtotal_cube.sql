-- Totals by type and status with all subtotals; no rows for an empty table.
SELECT CASE grouping(policy_type, claim_status)
           WHEN 0 THEN 'type_status' WHEN 1 THEN 'type' WHEN 2 THEN 'status' ELSE 'all'
       END AS total_level,
       policy_type, claim_status, count(*) AS claim_count,
       sum(claim_amount - recovery_amount) AS total_net_claim, sum(premium) AS total_premium
FROM claims
GROUP BY CUBE (policy_type, claim_status)
HAVING count(*) > 0
