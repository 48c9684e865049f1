-- One line per model: versions, current aliases, validation counts and the last event.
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
SELECT vs.model_name, count(*) AS n_versions, max(vs.version) AS latest_version,
       (SELECT version FROM holder h WHERE h.model_name = vs.model_name AND alias = 'Champion') AS champion_version,
       (SELECT version FROM holder h WHERE h.model_name = vs.model_name AND alias = 'Challenger') AS challenger_version,
       count(*) FILTER (WHERE status = 'PASSED') AS n_passed, count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE status = 'PENDING') AS n_pending, count(*) FILTER (WHERE status IS NULL) AS n_unvalidated,
       (SELECT max(logged_at) FROM registry_log r WHERE r.model_name = vs.model_name) AS last_event_at
FROM vs GROUP BY vs.model_name
