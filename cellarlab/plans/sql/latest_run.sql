-- Newest run per model and run name (ties to the larger run_id) and the number of runs.
SELECT model_name, run_name, run_id, start_time, count(*) OVER (PARTITION BY model_name, run_name) AS n_runs
FROM (SELECT * FROM tracking_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1)
QUALIFY row_number() OVER (PARTITION BY model_name, run_name ORDER BY start_time DESC, run_id DESC) = 1
