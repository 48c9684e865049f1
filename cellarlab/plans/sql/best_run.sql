-- Best valid trial of every sweep: highest auc, then earliest start, then smallest run_id.
SELECT parent_run_id, model_name, run_id, metrics['auc'] AS auc, start_time
FROM (SELECT * FROM tracking_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1)
WHERE parent_run_id IS NOT NULL AND metrics['auc'] IS NOT NULL AND NOT isnan(metrics['auc'])
QUALIFY row_number() OVER (PARTITION BY parent_run_id ORDER BY metrics['auc'] DESC, start_time, run_id) = 1
