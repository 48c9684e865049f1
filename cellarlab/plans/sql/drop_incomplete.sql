-- Distinct samples whose 11 measurements are all present and not NaN.
SELECT * FROM (SELECT * FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) WHERE NOT (isnan(coalesce(fixed_acidity,'nan'::double)) OR isnan(coalesce(volatile_acidity,'nan'::double)) OR isnan(coalesce(citric_acid,'nan'::double)) OR isnan(coalesce(residual_sugar,'nan'::double)) OR isnan(coalesce(chlorides,'nan'::double)) OR isnan(coalesce(free_sulfur_dioxide,'nan'::double)) OR isnan(coalesce(total_sulfur_dioxide,'nan'::double)) OR isnan(coalesce(density,'nan'::double)) OR isnan(coalesce(pH,'nan'::double)) OR isnan(coalesce(sulphates,'nan'::double)) OR isnan(coalesce(alcohol,'nan'::double)))
