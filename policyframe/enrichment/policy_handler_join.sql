-- All claims with the rates of their type and the handlers of their policy.
SELECT policy_id, policy_type, claim_amount, rate AS rate_factor, handler_name
FROM claims LEFT JOIN policy_rates USING (policy_type) LEFT JOIN policy_handlers USING (policy_id)
