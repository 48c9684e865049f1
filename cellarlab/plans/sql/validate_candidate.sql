-- PENDING versions checked for a stored model, sane scores and a defined AUC.
WITH cur AS (
  SELECT model_name, version, kind, key, value FROM registry_log
  QUALIFY row_number() OVER (PARTITION BY model_name, version, kind, key ORDER BY seq DESC) = 1
), holder AS (
  SELECT model_name, key AS alias, version FROM registry_log WHERE kind = 'alias'
  QUALIFY row_number() OVER (PARTITION BY model_name, key ORDER BY seq DESC) = 1
), vs AS (
  SELECT model_name, version,
         max(value) FILTER (WHERE kind = 'version' AND key = 'run_id') AS run_id,
         max(value) FILTER (WHERE kind = 'tag' AND key = 'model_validation_status') AS status,
         coalesce(max(value) FILTER (WHERE kind = 'tag' AND key = 'baseline') = 'true', false) AS baseline
  FROM (SELECT DISTINCT model_name, version FROM registry_log) v LEFT JOIN cur USING (model_name, version)
  GROUP BY model_name, version
), rs AS (SELECT DISTINCT ON (run_id, sample_id) * FROM run_scores),
lab AS (SELECT sample_id, CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS label
        FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1),
sc AS (SELECT rs.run_id, rs.score, lab.label FROM rs JOIN lab USING (sample_id) WHERE rs.score IS NOT NULL AND NOT isnan(rs.score)),
g AS (SELECT run_id, score, sum(label) AS p, count(*) - sum(label) AS n FROM sc GROUP BY ALL),
b AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY run_id ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM g),
auc AS (SELECT run_id, CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (2 * nb + n)) / (2.0 * sum(p) * sum(n)) END AS auc FROM b GROUP BY run_id),
runs AS (SELECT * FROM tracking_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1),
ok AS (SELECT run_id, count(*) > 0 AND count(*) FILTER (WHERE score IS NULL OR isnan(score) OR score < 0 OR score > 1) = 0 AS scores_ok
       FROM run_scores GROUP BY run_id)
SELECT vs.model_name, vs.version, vs.run_id,
       coalesce(runs.model_path IS NOT NULL AND runs.signature IS NOT NULL, false) AS has_model,
       coalesce(ok.scores_ok, false) AS scores_ok, auc.auc,
       CASE WHEN coalesce(runs.model_path IS NOT NULL AND runs.signature IS NOT NULL, false) AND coalesce(ok.scores_ok, false)
            AND auc.auc IS NOT NULL THEN 'PASSED' ELSE 'FAILED' END AS status
FROM vs LEFT JOIN runs USING (run_id) LEFT JOIN ok USING (run_id) LEFT JOIN auc USING (run_id)
WHERE vs.status = 'PENDING'
