-- Claims per handler: the policy's handlers, else the type's, else nobody.
WITH of_policy AS (
    SELECT policy_id, list(DISTINCT handler_name) AS names
    FROM policy_handlers WHERE handler_name IS NOT NULL GROUP BY policy_id
), of_type AS (
    SELECT policy_type, list(DISTINCT handler_name) AS names
    FROM claim_handlers WHERE handler_name IS NOT NULL GROUP BY policy_type
), assigned AS (
    SELECT unnest(coalesce(of_policy.names, of_type.names, [NULL])) AS handler_name, claim_status,
           claim_amount - recovery_amount AS net
    FROM claims LEFT JOIN of_policy USING (policy_id) LEFT JOIN of_type USING (policy_type)
)
SELECT handler_name, count(*) AS claim_count, count(*) FILTER (claim_status = 'Pending') AS pending_count,
       count(*) FILTER (net > 3000) AS high_risk_count, sum(net) AS total_net_claim
FROM assigned
GROUP BY handler_name
