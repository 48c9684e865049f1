-- Features of complete rows joined to labels of rows with a score, by sample key.
WITH f AS (
  SELECT DISTINCT sample_id, fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, pH, sulphates, alcohol, CASE WHEN wine_type = 'red' THEN 1 ELSE 0 END AS is_red
  FROM wine_samples WHERE NOT (isnan(coalesce(fixed_acidity,'nan'::double)) OR isnan(coalesce(volatile_acidity,'nan'::double)) OR isnan(coalesce(citric_acid,'nan'::double)) OR isnan(coalesce(residual_sugar,'nan'::double)) OR isnan(coalesce(chlorides,'nan'::double)) OR isnan(coalesce(free_sulfur_dioxide,'nan'::double)) OR isnan(coalesce(total_sulfur_dioxide,'nan'::double)) OR isnan(coalesce(density,'nan'::double)) OR isnan(coalesce(pH,'nan'::double)) OR isnan(coalesce(sulphates,'nan'::double)) OR isnan(coalesce(alcohol,'nan'::double)))
), l AS (
  SELECT DISTINCT sample_id, CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS label
  FROM wine_samples WHERE quality IS NOT NULL
)
SELECT sample_id, fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, pH, sulphates, alcohol, is_red, label FROM f JOIN l USING (sample_id)
