-- Groups of two or more distinct complete samples with equal type and measurements.
SELECT wine_type, fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, pH, sulphates, alcohol, count(*) AS n_samples, min(sample_id) AS min_sample_id,
       sum(CASE WHEN quality >= 7 THEN 1 ELSE 0 END) AS n_positive,
       sum(CASE WHEN quality >= 7 THEN 1 ELSE 0 END) > 0 AND sum(CASE WHEN quality >= 7 THEN 1 ELSE 0 END) < count(*) AS labels_disagree
FROM (SELECT * FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) WHERE NOT (isnan(coalesce(fixed_acidity,'nan'::double)) OR isnan(coalesce(volatile_acidity,'nan'::double)) OR isnan(coalesce(citric_acid,'nan'::double)) OR isnan(coalesce(residual_sugar,'nan'::double)) OR isnan(coalesce(chlorides,'nan'::double)) OR isnan(coalesce(free_sulfur_dioxide,'nan'::double)) OR isnan(coalesce(total_sulfur_dioxide,'nan'::double)) OR isnan(coalesce(density,'nan'::double)) OR isnan(coalesce(pH,'nan'::double)) OR isnan(coalesce(sulphates,'nan'::double)) OR isnan(coalesce(alcohol,'nan'::double)))
GROUP BY wine_type, fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, pH, sulphates, alcohol HAVING count(*) >= 2
