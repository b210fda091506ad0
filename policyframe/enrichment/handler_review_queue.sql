-- Each handler's five most expensive pending high-risk claims.
WITH of_policy AS (
    SELECT policy_id, list(DISTINCT handler_name) AS names
    FROM policy_handlers WHERE handler_name IS NOT NULL GROUP BY policy_id
), of_type AS (
    SELECT policy_type, list(DISTINCT handler_name) AS names
    FROM claim_handlers WHERE handler_name IS NOT NULL GROUP BY policy_type
), assigned AS (
    SELECT unnest(coalesce(of_policy.names, of_type.names, [NULL])) AS handler_name, policy_id, reported_at,
           claim_amount - recovery_amount AS net_claim
    FROM claims LEFT JOIN of_policy USING (policy_id) LEFT JOIN of_type USING (policy_type)
    WHERE claim_status = 'Pending' AND claim_amount - recovery_amount > 3000
)
SELECT handler_name,
       row_number() OVER (
           PARTITION BY handler_name ORDER BY net_claim DESC, reported_at NULLS LAST, policy_id NULLS LAST
       )::INTEGER AS position,
       policy_id, reported_at, net_claim
FROM assigned
QUALIFY position <= 5
