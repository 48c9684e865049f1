-- Best round and patience-50 stop round of every logged validation curve.
WITH d AS (SELECT DISTINCT ON (run_id, round) * FROM round_losses),
m AS (
  SELECT *, (val_loss IS NOT NULL AND NOT isnan(val_loss)) AS ok,
         min(CASE WHEN val_loss IS NOT NULL AND NOT isnan(val_loss) THEN val_loss END)
           OVER (PARTITION BY run_id ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
  FROM d
), i AS (
  SELECT *, ok AND (prev_min IS NULL OR val_loss < prev_min) AS improves FROM m
), l AS (
  SELECT *, max(CASE WHEN improves THEN round END) OVER (PARTITION BY run_id ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_improve FROM i
), s AS (
  SELECT run_id, count(*) AS n_rounds,
         coalesce(min(round) FILTER (WHERE last_improve IS NOT NULL AND round - last_improve >= 50), max(round)) AS stop_round,
         max(round) AS last_round, arg_max(val_loss, round) AS last_val_loss
  FROM l GROUP BY run_id
), b AS (
  SELECT l.run_id, max(l.round) AS best_round, arg_max(l.val_loss, l.round) AS best_val_loss
  FROM l JOIN s USING (run_id) WHERE l.improves AND l.round <= s.stop_round GROUP BY l.run_id
)
SELECT s.run_id, s.n_rounds, b.best_round::INTEGER AS best_round, b.best_val_loss, s.stop_round::INTEGER AS stop_round,
       s.last_round::INTEGER AS last_round, s.last_val_loss
FROM s LEFT JOIN b USING (run_id)
