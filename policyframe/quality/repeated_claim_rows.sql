-- The rows that occur several times, and the net amount of their surplus copies.
SELECT * EXCLUDE (copies), claim_amount - recovery_amount AS net_claim, copies,
       (net_claim * (copies - 1))::DECIMAL(38, 2) AS surplus_net_claim
FROM (SELECT *, count(*) AS copies FROM claims GROUP BY ALL)
WHERE copies > 1
