-- Newest valid score per model and sample (latest run start, ties to the larger run id).
WITH r AS (SELECT * FROM tracking_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1),
s AS (SELECT DISTINCT ON (run_id, sample_id) * FROM run_scores WHERE score IS NOT NULL AND NOT isnan(score))
SELECT r.model_name, s.sample_id, s.run_id, r.start_time, s.score
FROM s JOIN r USING (run_id)
QUALIFY row_number() OVER (PARTITION BY r.model_name, s.sample_id ORDER BY r.start_time DESC, s.run_id DESC) = 1
