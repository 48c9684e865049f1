-- Current holder of each alias of each model and the number of assignments.
SELECT model_name, key AS alias, version, seq, logged_at, count(*) OVER (PARTITION BY model_name, key) AS n_assignments
FROM registry_log WHERE kind = 'alias'
QUALIFY row_number() OVER (PARTITION BY model_name, key ORDER BY seq DESC) = 1
