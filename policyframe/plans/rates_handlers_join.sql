-- All claims with the rates and the handlers of their type.
SELECT policy_type, claim_amount, rate AS rate_factor, handler_name
FROM claims LEFT JOIN policy_rates USING (policy_type) LEFT JOIN claim_handlers USING (policy_type)
