-- Challenger against Champion, else newest baseline, by test AUC; a tie passes, NULL fails.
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
h AS (SELECT m.model_name, ch.version AS challenger_version, c.version AS champion_version, bl.baseline_version
      FROM (SELECT DISTINCT model_name FROM registry_log) m
      JOIN holder ch ON ch.model_name = m.model_name AND ch.alias = 'Challenger'
      LEFT JOIN holder c ON c.model_name = m.model_name AND c.alias = 'Champion'
      LEFT JOIN (SELECT model_name, max(version) AS baseline_version FROM vs WHERE baseline GROUP BY model_name) bl ON bl.model_name = m.model_name),
t AS (SELECT *, CASE WHEN champion_version IS NOT NULL THEN 'champion' WHEN baseline_version IS NOT NULL THEN 'baseline' END AS target_role,
             coalesce(champion_version, baseline_version) AS target_version FROM h),
x AS (SELECT t.*, a1.auc AS challenger_auc, a2.auc AS target_auc
      FROM t LEFT JOIN vs v1 ON v1.model_name = t.model_name AND v1.version = t.challenger_version
      LEFT JOIN auc a1 ON a1.run_id = v1.run_id
      LEFT JOIN vs v2 ON v2.model_name = t.model_name AND v2.version = t.target_version
      LEFT JOIN auc a2 ON a2.run_id = v2.run_id)
SELECT model_name, challenger_version, target_role, target_version, challenger_auc, target_auc,
       coalesce(challenger_auc >= target_auc, false) AS passed
FROM x
