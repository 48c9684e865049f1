-- Exact AUC per run and production lot (trimmed, upper-cased; NULL is a lot).
WITH rs AS (SELECT DISTINCT ON (run_id, sample_id) * FROM run_scores),
lab AS (SELECT sample_id, wine_type, lot_code, CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS label
        FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1),
sc AS (SELECT rs.run_id, rs.score, lab.* EXCLUDE (sample_id) FROM rs JOIN lab USING (sample_id)
       WHERE rs.score IS NOT NULL AND NOT isnan(rs.score)),
g AS (SELECT run_id, upper(regexp_replace(lot_code, '^\s+|\s+$', '', 'g')) AS lot, score, sum(label) AS p, count(*) - sum(label) AS n FROM sc GROUP BY ALL),
b AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY run_id, lot, ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM g),
a AS (SELECT run_id, lot, sum(p) AS n_positive, sum(n) AS n_negative, sum(p * (2 * nb + n)) AS u2 FROM b GROUP BY ALL)
SELECT run_id, lot, (n_positive + n_negative)::BIGINT AS n_scored, n_positive::BIGINT AS n_positive,
       CASE WHEN n_positive > 0 AND n_negative > 0 THEN u2 / (2.0 * n_positive * n_negative) END AS auc
FROM a
