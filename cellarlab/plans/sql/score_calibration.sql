-- Mean score and share of high quality per run and tenth of [0, 1].
WITH rs AS (SELECT DISTINCT ON (run_id, sample_id) * FROM run_scores),
lab AS (SELECT sample_id, CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS label FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1),
b AS (SELECT run_id, score, label, (SELECT count(*) FROM range(1, 10) t(k) WHERE rs.score >= k::DOUBLE / 10)::INT AS band
      FROM rs JOIN lab USING (sample_id) WHERE NOT isnan(score) AND score BETWEEN 0 AND 1)
SELECT run_id, band, count(*) AS n_scored, avg(score) AS mean_score, avg(label) AS positive_rate FROM b GROUP BY ALL
