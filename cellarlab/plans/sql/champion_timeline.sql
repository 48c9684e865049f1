-- Every Champion assignment with the version it replaced and when it was replaced.
SELECT model_name, seq, logged_at, version,
       lag(version) OVER (PARTITION BY model_name ORDER BY seq) AS previous_version,
       lead(logged_at) OVER (PARTITION BY model_name ORDER BY seq) AS replaced_at
FROM registry_log WHERE kind = 'alias' AND key = 'Champion'
