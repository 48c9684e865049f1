-- Medians by class and negative quartiles per measurement; direction and separation.
WITH f AS (
  SELECT sample_id, fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, pH, sulphates, alcohol, CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS label FROM (SELECT * FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) WHERE NOT (isnan(coalesce(fixed_acidity,'nan'::double)) OR isnan(coalesce(volatile_acidity,'nan'::double)) OR isnan(coalesce(citric_acid,'nan'::double)) OR isnan(coalesce(residual_sugar,'nan'::double)) OR isnan(coalesce(chlorides,'nan'::double)) OR isnan(coalesce(free_sulfur_dioxide,'nan'::double)) OR isnan(coalesce(total_sulfur_dioxide,'nan'::double)) OR isnan(coalesce(density,'nan'::double)) OR isnan(coalesce(pH,'nan'::double)) OR isnan(coalesce(sulphates,'nan'::double)) OR isnan(coalesce(alcohol,'nan'::double)))
), v AS (UNPIVOT f ON fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, pH, sulphates, alcohol INTO NAME feature VALUE value), q AS (
  SELECT feature, label, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3 FROM v GROUP BY feature, label
)
SELECT p.feature, p.median AS median_pos, n.median AS median_neg, n.q1 AS q1_neg, n.q3 AS q3_neg,
       CASE WHEN p.median > n.median THEN 'higher' WHEN p.median < n.median THEN 'lower' ELSE 'equal' END AS direction,
       p.median < n.q1 OR p.median > n.q3 AS separated
FROM (SELECT * FROM q WHERE label = 1) p JOIN (SELECT * FROM q WHERE label = 0) n USING (feature)
