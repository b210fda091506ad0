-- The claims that have a rate, once per rate.
SELECT policy_type, claim_amount, rate AS rate_factor
FROM claims JOIN policy_rates USING (policy_type)
