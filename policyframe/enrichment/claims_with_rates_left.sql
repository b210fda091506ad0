-- All claims, with their rates where there are any.
SELECT policy_type, claim_amount, rate AS rate_factor
FROM claims LEFT JOIN policy_rates USING (policy_type)
