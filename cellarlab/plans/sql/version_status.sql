-- Each version with its current run, status, baseline flag and the aliases it holds now.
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
)
SELECT vs.model_name, vs.version, vs.run_id, vs.status, vs.baseline,
       coalesce((SELECT list_sort(list(h.alias)) FROM holder h WHERE h.model_name = vs.model_name AND h.version = vs.version), []::VARCHAR[]) AS aliases
FROM vs
