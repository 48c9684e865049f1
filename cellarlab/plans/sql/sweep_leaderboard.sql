-- The five best valid trials of every sweep.
SELECT parent_run_id, rank::INTEGER AS rank, run_id, auc, TRY_CAST(params['max_depth'] AS INTEGER) AS max_depth,
       TRY_CAST(params['learning_rate'] AS DOUBLE) AS learning_rate
FROM (
  SELECT *, metrics['auc'] AS auc,
         row_number() OVER (PARTITION BY parent_run_id ORDER BY metrics['auc'] DESC, start_time, run_id) AS rank
  FROM (SELECT * FROM tracking_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1)
  WHERE parent_run_id IS NOT NULL AND metrics['auc'] IS NOT NULL AND NOT isnan(metrics['auc'])
) WHERE rank <= 5
