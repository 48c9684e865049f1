-- Largest gap between each month's distribution and that of all earlier months, at every value that occurs.
WITH s AS (SELECT * FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1),
l AS (SELECT date_trunc('month', measured_at)::DATE AS month, feature, value FROM
      (UNPIVOT (SELECT measured_at, fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide,
                total_sulfur_dioxide, density, "pH", sulphates, alcohol FROM s) ON COLUMNS(* EXCLUDE (measured_at)) INTO NAME feature VALUE value)
      WHERE NOT isnan(value)),
m AS (SELECT DISTINCT date_trunc('month', measured_at)::DATE AS month FROM s),
f AS (SELECT DISTINCT feature FROM l),
c AS (SELECT m.month, l.feature, l.value, count(*) FILTER (WHERE l.month = m.month) AS a, count(*) FILTER (WHERE l.month < m.month) AS b
      FROM m JOIN l ON l.month <= m.month GROUP BY ALL),
r AS (SELECT *, sum(a) OVER w AS ra, sum(b) OVER w AS rb, sum(a) OVER t AS na, sum(b) OVER t AS nb FROM c
      WINDOW w AS (PARTITION BY month, feature ORDER BY value), t AS (PARTITION BY month, feature)),
d AS (SELECT month, feature, max(na) AS na, max(nb) AS nb, max(abs(ra / na - rb / nb)) AS drift FROM r GROUP BY ALL)
SELECT m.month, f.feature, coalesce(na, 0)::BIGINT AS n_month, coalesce(nb, 0)::BIGINT AS n_earlier,
       CASE WHEN na > 0 AND nb > 0 THEN drift END AS drift
FROM m CROSS JOIN f LEFT JOIN d ON d.month = m.month AND d.feature = f.feature
