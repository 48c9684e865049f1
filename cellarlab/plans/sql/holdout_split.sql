-- Seeded 60/40 split ordered by md5('123:' || sample_id).
WITH f AS (
  SELECT sample_id, fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, pH, sulphates, alcohol,
         CASE WHEN wine_type = 'red' THEN 1 ELSE 0 END AS is_red,
         CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS label
  FROM (SELECT * FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) WHERE NOT (isnan(coalesce(fixed_acidity,'nan'::double)) OR isnan(coalesce(volatile_acidity,'nan'::double)) OR isnan(coalesce(citric_acid,'nan'::double)) OR isnan(coalesce(residual_sugar,'nan'::double)) OR isnan(coalesce(chlorides,'nan'::double)) OR isnan(coalesce(free_sulfur_dioxide,'nan'::double)) OR isnan(coalesce(total_sulfur_dioxide,'nan'::double)) OR isnan(coalesce(density,'nan'::double)) OR isnan(coalesce(pH,'nan'::double)) OR isnan(coalesce(sulphates,'nan'::double)) OR isnan(coalesce(alcohol,'nan'::double)))
), r AS (
  SELECT *, row_number() OVER (ORDER BY md5(concat_ws(':', '123', CAST(sample_id AS VARCHAR))), sample_id) - 1 AS rk,
         count(*) OVER () AS n
  FROM f
), s AS (
  SELECT *, (n * 3) // 5 AS n_train, (n - (n * 3) // 5 + 1) // 2 AS n_test FROM r
)
SELECT sample_id, CASE WHEN rk < n_train THEN 'train' ELSE 'holdout' END AS split FROM s
