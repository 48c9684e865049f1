-- Standard error of each run's AUC from the placements of single rows.
WITH rs AS (SELECT DISTINCT ON (run_id, sample_id) * FROM run_scores),
lab AS (SELECT sample_id, CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS label FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1),
sc AS (SELECT run_id, score, label FROM rs JOIN lab USING (sample_id) WHERE score IS NOT NULL AND NOT isnan(score)),
n AS (SELECT *, sum(label) OVER t AS np, sum(1 - label) OVER t AS nn,
             sum(1 - label) OVER upto AS n_le, sum(label) OVER upto AS p_le,
             sum(1 - label) OVER same AS n_eq, sum(label) OVER same AS p_eq
      FROM sc WINDOW t AS (PARTITION BY run_id), upto AS (PARTITION BY run_id ORDER BY score), same AS (PARTITION BY run_id, score)),
v AS (SELECT run_id, label, np, nn, CASE WHEN label = 1 THEN (n_le - n_eq / 2) / nullif(nn, 0) ELSE (np - p_le + p_eq / 2) / nullif(np, 0) END AS placement FROM n),
a AS (SELECT run_id, max(np) AS np, max(nn) AS nn, avg(placement) FILTER (WHERE label = 1) AS auc,
             var_samp(placement) FILTER (WHERE label = 1) AS vp, var_samp(placement) FILTER (WHERE label = 0) AS vn FROM v GROUP BY run_id)
SELECT r.run_id, coalesce(np, 0)::BIGINT AS n_positive, coalesce(nn, 0)::BIGINT AS n_negative, CASE WHEN np > 0 AND nn > 0 THEN auc END AS auc,
       CASE WHEN np > 1 AND nn > 1 THEN sqrt(vp / np + vn / nn) END AS std_error
FROM (SELECT DISTINCT run_id FROM run_scores) r LEFT JOIN a USING (run_id)
