-- Model inputs each stored signature requires that the scoring table lacks.
WITH r AS (SELECT * FROM tracking_runs WHERE signature IS NOT NULL QUALIFY row_number() OVER (PARTITION BY run_id) = 1),
k AS (SELECT run_id, model_name, json_keys(signature, '$.inputs') AS inputs FROM r),
avail AS (SELECT column_name AS name FROM (DESCRIBE wine_samples) UNION ALL SELECT 'is_red'),
miss AS (
  SELECT k.run_id, list_sort(list(DISTINCT u.name) FILTER (WHERE u.name IS NOT NULL AND u.name NOT IN (SELECT name FROM avail))) AS missing
  FROM k LEFT JOIN (SELECT run_id, unnest(inputs) AS name FROM k) u USING (run_id)
  GROUP BY k.run_id
)
SELECT k.run_id, k.model_name, CAST(len(k.inputs) AS INTEGER) AS n_inputs, coalesce(m.missing, []) AS missing_columns,
       len(coalesce(m.missing, [])) = 0 AS ok
FROM k JOIN miss m USING (run_id)
