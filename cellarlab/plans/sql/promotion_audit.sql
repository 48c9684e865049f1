-- Each Champion event with the version's last status, and the last comparison run that judged this version, before it.
WITH runs AS (SELECT DISTINCT ON (run_id) * FROM tracking_runs WHERE run_name = 'comparison'),
j AS (SELECT r.*, (SELECT arg_max(g.version, g.seq) FROM registry_log g WHERE g.model_name = r.model_name AND g.kind = 'alias'
                   AND g.key = 'Challenger' AND g.logged_at <= r.start_time) AS judged FROM runs r),
e AS (SELECT * FROM registry_log WHERE kind = 'alias' AND key = 'Champion'),
p AS (SELECT e.seq, j.run_id, metrics['challenger_auc'] AS ca, coalesce(metrics['champion_auc'], metrics['baseline_auc']) AS ta
      FROM e JOIN j ON j.model_name = e.model_name AND j.judged = e.version AND j.start_time <= e.logged_at
      QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY j.start_time DESC, j.run_id) = 1),
s AS (SELECT e.seq, t.value AS status FROM e JOIN registry_log t ON t.model_name = e.model_name AND t.version = e.version AND t.kind = 'tag'
      AND t.key = 'model_validation_status' AND t.seq < e.seq QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY t.seq DESC) = 1)
SELECT e.seq, e.model_name, e.version, s.status, p.run_id AS comparison_run_id, p.ca AS challenger_auc, p.ta AS target_auc,
       coalesce(s.status = 'PASSED' AND NOT isnan(p.ca) AND NOT isnan(p.ta) AND p.ca >= p.ta, false) AS justified
FROM e LEFT JOIN s USING (seq) LEFT JOIN p USING (seq)
