-- The part of each positive net claim, unless rejected or withdrawn, that lies in each layer, added up per type and year.
WITH layered AS (
    SELECT policy_type, year(reported_at)::INTEGER AS report_year, claim_amount - recovery_amount AS net,
           unnest([0, 5000, 25000, 100000])::BIGINT AS layer_from,
           unnest([5000, 25000, 100000, NULL])::BIGINT AS layer_to
    FROM (SELECT *, regexp_replace(lower(trim(claim_status, ' ' || chr(9) || chr(160))), '[^ -~]', '?', 'g') AS letters
          FROM claims)
    WHERE claim_amount > recovery_amount
      AND (levenshtein(letters, 'rejected') <= 1 OR levenshtein(letters, 'withdrawn') <= 1) IS NOT TRUE
)
SELECT policy_type, report_year, layer_from, layer_to, count(*) FILTER (net > layer_from) AS claim_count,
       sum(greatest(least(net, layer_to) - layer_from, 0)) AS layer_loss,
       layer_loss::DOUBLE / sum(net)::DOUBLE AS loss_share
FROM layered
GROUP BY policy_type, report_year, layer_from, layer_to
