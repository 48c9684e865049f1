-- Every version with a run_id event traced to its run.
WITH v AS (
  SELECT model_name, version, value AS run_id FROM registry_log WHERE kind = 'version' AND key = 'run_id'
  QUALIFY row_number() OVER (PARTITION BY model_name, version ORDER BY seq DESC) = 1
), r AS (SELECT * FROM tracking_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1)
SELECT v.model_name, v.version, v.run_id, r.run_name, r.parent_run_id, r.start_time, r.metrics['auc'] AS auc,
       r.eval_split, r.model_path
FROM v LEFT JOIN r USING (run_id)
