-- How many of the largest net losses reach 50, 80 and 95 percent of each type's total.
WITH losses AS (
    SELECT policy_type, claim_amount - recovery_amount AS net FROM claims WHERE claim_amount > recovery_amount
), running AS (
    SELECT policy_type, net, row_number() OVER by_size AS claims, sum(net) OVER by_size AS so_far,
           sum(net) OVER (PARTITION BY policy_type) AS total
    FROM losses
    WINDOW by_size AS (PARTITION BY policy_type ORDER BY net DESC ROWS UNBOUNDED PRECEDING)
)
SELECT policy_type, count(*) AS claim_count, sum(net) AS total_net_claim,
       min(claims) FILTER (so_far * 100 >= total * 50) AS claims_for_50,
       min(claims) FILTER (so_far * 100 >= total * 80) AS claims_for_80,
       min(claims) FILTER (so_far * 100 >= total * 95) AS claims_for_95
FROM running
GROUP BY policy_type
