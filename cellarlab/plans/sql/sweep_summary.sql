-- Size, spread and best result of every sweep.
SELECT parent_run_id, any_value(model_name) AS model_name, count(*) AS n_trials,
       count(*) FILTER (WHERE metrics['auc'] IS NOT NULL AND NOT isnan(metrics['auc'])) AS n_valid,
       max(metrics['auc']) FILTER (WHERE metrics['auc'] IS NOT NULL AND NOT isnan(metrics['auc'])) AS best_auc,
       median(metrics['auc']) FILTER (WHERE metrics['auc'] IS NOT NULL AND NOT isnan(metrics['auc'])) AS median_auc,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM (SELECT * FROM tracking_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1) WHERE parent_run_id IS NOT NULL GROUP BY parent_run_id
