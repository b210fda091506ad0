-- Each month's latest net amount, multiplied by the growth that older months showed from that age on.
WITH effective AS (
    SELECT * REPLACE (
        greatest(reported_at, max(changed_at) OVER (PARTITION BY policy_id, reported_at ORDER BY change_id)) AS changed_at
    )
    FROM (SELECT DISTINCT * FROM claim_changes WHERE policy_id IS NOT NULL AND reported_at IS NOT NULL)
), changes AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY policy_id, reported_at ORDER BY change_id) AS next_changed_at
    FROM effective
), first_changes AS (
    SELECT policy_id, reported_at, arg_min(changed_at, change_id) AS changed_at FROM changes GROUP BY ALL
), as_spelled AS (
    SELECT policy_type, claim_status, reported_at, claim_amount - recovery_amount AS net,
           changed_at AS since, next_changed_at AS till
    FROM changes WHERE change_type <> 'delete'
    UNION ALL
    SELECT policy_type, claim_status, reported_at, claim_amount - recovery_amount, reported_at, changed_at
    FROM claims LEFT JOIN first_changes USING (policy_id, reported_at) WHERE reported_at IS NOT NULL
), versions AS (
    SELECT first_value(unpadded) OVER (PARTITION BY lower(unpadded) ORDER BY uses DESC, found) AS policy_type,
           CASE WHEN levenshtein(letters, 'rejected') <= 1 OR levenshtein(letters, 'withdrawn') <= 1 THEN 0 ELSE net END AS net,
           reported_at, since, till
    FROM (SELECT *, policy_type AS found, count(*) OVER (PARTITION BY policy_type) AS uses,
                 trim(policy_type, ' ' || chr(9) || chr(160)) AS unpadded,
                 regexp_replace(lower(trim(claim_status, ' ' || chr(9) || chr(160))), '[^ -~]', '?', 'g') AS letters
          FROM as_spelled)
), movements AS (
    SELECT policy_type, date_trunc('month', reported_at)::DATE AS report_month, net,
           least(12, greatest(0, date_diff('month', reported_at, moved_at))) AS moved_in
    FROM (SELECT policy_type, reported_at, net, since AS moved_at FROM versions
          UNION ALL SELECT policy_type, reported_at, -net, till FROM versions WHERE till IS NOT NULL)
), triangle AS (
    SELECT policy_type, report_month, age::INTEGER AS development_month,
           coalesce(sum(net) FILTER (moved_in <= age), 0) AS incurred_net
    FROM (SELECT *, unnest(range(13)) AS age FROM movements)
    WHERE report_month + to_months(age) <= (SELECT max(report_month + to_months(moved_in)) FROM movements)
    GROUP BY policy_type, report_month, age
), steps AS (
    SELECT a.policy_type, a.development_month, sum(b.incurred_net)::DOUBLE / sum(a.incurred_net)::DOUBLE AS growth
    FROM triangle a
    JOIN triangle b ON b.policy_type IS NOT DISTINCT FROM a.policy_type AND b.report_month = a.report_month
                   AND b.development_month = a.development_month + 1
    GROUP BY ALL
    HAVING sum(a.incurred_net) > 0 AND sum(b.incurred_net) > 0
), latest AS (
    SELECT *, (SELECT coalesce(product(growth), 1) FROM steps s
               WHERE s.policy_type IS NOT DISTINCT FROM t.policy_type
                 AND s.development_month >= t.development_month) AS development_factor
    FROM triangle t
    QUALIFY development_month = max(development_month) OVER (PARTITION BY policy_type, report_month)
)
SELECT *, incurred_net * development_factor AS ultimate_net, incurred_net * (development_factor - 1) AS reserve
FROM latest
