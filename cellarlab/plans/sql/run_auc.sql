-- Exact AUC per run: ties count one half; NULL when a class is absent.
WITH rs AS (SELECT DISTINCT ON (run_id, sample_id) * FROM run_scores),
lab AS (SELECT sample_id, wine_type, lot_code, CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS label
        FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1),
sc AS (SELECT rs.run_id, rs.score, lab.* EXCLUDE (sample_id) FROM rs JOIN lab USING (sample_id)
       WHERE rs.score IS NOT NULL AND NOT isnan(rs.score)),
g AS (SELECT run_id,  score, sum(label) AS p, count(*) - sum(label) AS n FROM sc GROUP BY ALL),
b AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY run_id,  ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM g),
a AS (SELECT run_id,  sum(p) AS n_positive, sum(n) AS n_negative, sum(p * (2 * nb + n)) AS u2 FROM b GROUP BY ALL)
, m AS (SELECT run_id, count(*) FILTER (WHERE score IS NULL OR isnan(score)) AS n_missing_score FROM rs GROUP BY run_id)
SELECT m.run_id, coalesce(a.n_positive + a.n_negative, 0)::BIGINT AS n_scored, coalesce(a.n_positive, 0)::BIGINT AS n_positive,
       coalesce(a.n_negative, 0)::BIGINT AS n_negative, m.n_missing_score,
       CASE WHEN a.n_positive > 0 AND a.n_negative > 0 THEN a.u2 / (2.0 * a.n_positive * a.n_negative) END AS auc
FROM m LEFT JOIN a USING (run_id)
