-- Exact quartiles, whiskers within 1.5 IQR and outlier counts per measurement and class.
WITH f AS (
  SELECT sample_id, fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, pH, sulphates, alcohol, CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS label FROM (SELECT * FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) WHERE NOT (isnan(coalesce(fixed_acidity,'nan'::double)) OR isnan(coalesce(volatile_acidity,'nan'::double)) OR isnan(coalesce(citric_acid,'nan'::double)) OR isnan(coalesce(residual_sugar,'nan'::double)) OR isnan(coalesce(chlorides,'nan'::double)) OR isnan(coalesce(free_sulfur_dioxide,'nan'::double)) OR isnan(coalesce(total_sulfur_dioxide,'nan'::double)) OR isnan(coalesce(density,'nan'::double)) OR isnan(coalesce(pH,'nan'::double)) OR isnan(coalesce(sulphates,'nan'::double)) OR isnan(coalesce(alcohol,'nan'::double)))
), v AS (UNPIVOT f ON fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, pH, sulphates, alcohol INTO NAME feature VALUE value), q AS (
  SELECT feature, label, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3 FROM v GROUP BY feature, label
), x AS (
  SELECT q.*, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q
)
SELECT x.feature, x.label, x.n, x.q1, x.median, x.q3,
       min(v.value) FILTER (WHERE v.value >= lo_f AND v.value <= hi_f) AS whisker_low,
       max(v.value) FILTER (WHERE v.value >= lo_f AND v.value <= hi_f) AS whisker_high,
       count(*) FILTER (WHERE v.value < lo_f OR v.value > hi_f) AS n_outliers
FROM x JOIN v USING (feature, label)
GROUP BY x.feature, x.label, x.n, x.q1, x.median, x.q3
