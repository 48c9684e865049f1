-- One row per run and parameter or metric.
WITH r AS (SELECT * FROM tracking_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1)
SELECT run_id, model_name, run_name, 'param' AS kind, e.key AS name, e.value AS text_value, TRY_CAST(e.value AS DOUBLE) AS num_value
FROM r, unnest(map_entries(params)) AS t(e)
UNION ALL
SELECT run_id, model_name, run_name, 'metric' AS kind, e.key AS name, NULL AS text_value, e.value AS num_value
FROM r, unnest(map_entries(metrics)) AS t(e)
