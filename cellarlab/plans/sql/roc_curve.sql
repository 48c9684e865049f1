-- Exact ROC points per run and distinct score threshold.
WITH rs AS (SELECT DISTINCT ON (run_id, sample_id) * FROM run_scores),
lab AS (SELECT sample_id, wine_type, lot_code, CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS label
        FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1),
sc AS (SELECT rs.run_id, rs.score, lab.* EXCLUDE (sample_id) FROM rs JOIN lab USING (sample_id)
       WHERE rs.score IS NOT NULL AND NOT isnan(rs.score)),
g AS (SELECT run_id, score, sum(label) AS p, count(*) - sum(label) AS n FROM sc GROUP BY ALL),
c AS (SELECT *, sum(p) OVER w AS p_ge, sum(n) OVER w AS n_ge, sum(p) OVER (PARTITION BY run_id) AS pt,
             sum(n) OVER (PARTITION BY run_id) AS nt
      FROM g WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run_id, score AS threshold, (p + n)::BIGINT AS n_at_threshold,
       CASE WHEN pt > 0 THEN p_ge / pt END AS tpr, CASE WHEN nt > 0 THEN n_ge / nt END AS fpr
FROM c
