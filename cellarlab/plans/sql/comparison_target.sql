-- The version each model's Challenger must beat: Champion, else newest baseline.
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
), m AS (
  SELECT DISTINCT model_name FROM registry_log
), c AS (SELECT model_name, version AS champion_version FROM holder WHERE alias = 'Champion'),
b AS (SELECT model_name, max(version) AS baseline_version FROM vs WHERE baseline GROUP BY model_name)
SELECT m.model_name, c.champion_version, b.baseline_version, coalesce(c.champion_version, b.baseline_version) AS target_version,
       CASE WHEN c.champion_version IS NOT NULL THEN 'champion' WHEN b.baseline_version IS NOT NULL THEN 'baseline' END AS target_role
FROM m LEFT JOIN c USING (model_name) LEFT JOIN b USING (model_name)
