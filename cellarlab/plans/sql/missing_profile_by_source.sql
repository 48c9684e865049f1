-- NULL and NaN counts per wine type and column over distinct samples.
WITH d AS (SELECT * FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1)
SELECT wine_type, 'fixed_acidity' AS column_name, count(*) AS n_samples, count(*) FILTER (WHERE fixed_acidity IS NULL) AS n_null, count(*) FILTER (WHERE isnan(fixed_acidity)) AS n_nan, (count(*) FILTER (WHERE fixed_acidity IS NULL) + count(*) FILTER (WHERE isnan(fixed_acidity))) / count(*) AS missing_rate FROM d GROUP BY wine_type
UNION ALL
SELECT wine_type, 'volatile_acidity' AS column_name, count(*) AS n_samples, count(*) FILTER (WHERE volatile_acidity IS NULL) AS n_null, count(*) FILTER (WHERE isnan(volatile_acidity)) AS n_nan, (count(*) FILTER (WHERE volatile_acidity IS NULL) + count(*) FILTER (WHERE isnan(volatile_acidity))) / count(*) AS missing_rate FROM d GROUP BY wine_type
UNION ALL
SELECT wine_type, 'citric_acid' AS column_name, count(*) AS n_samples, count(*) FILTER (WHERE citric_acid IS NULL) AS n_null, count(*) FILTER (WHERE isnan(citric_acid)) AS n_nan, (count(*) FILTER (WHERE citric_acid IS NULL) + count(*) FILTER (WHERE isnan(citric_acid))) / count(*) AS missing_rate FROM d GROUP BY wine_type
UNION ALL
SELECT wine_type, 'residual_sugar' AS column_name, count(*) AS n_samples, count(*) FILTER (WHERE residual_sugar IS NULL) AS n_null, count(*) FILTER (WHERE isnan(residual_sugar)) AS n_nan, (count(*) FILTER (WHERE residual_sugar IS NULL) + count(*) FILTER (WHERE isnan(residual_sugar))) / count(*) AS missing_rate FROM d GROUP BY wine_type
UNION ALL
SELECT wine_type, 'chlorides' AS column_name, count(*) AS n_samples, count(*) FILTER (WHERE chlorides IS NULL) AS n_null, count(*) FILTER (WHERE isnan(chlorides)) AS n_nan, (count(*) FILTER (WHERE chlorides IS NULL) + count(*) FILTER (WHERE isnan(chlorides))) / count(*) AS missing_rate FROM d GROUP BY wine_type
UNION ALL
SELECT wine_type, 'free_sulfur_dioxide' AS column_name, count(*) AS n_samples, count(*) FILTER (WHERE free_sulfur_dioxide IS NULL) AS n_null, count(*) FILTER (WHERE isnan(free_sulfur_dioxide)) AS n_nan, (count(*) FILTER (WHERE free_sulfur_dioxide IS NULL) + count(*) FILTER (WHERE isnan(free_sulfur_dioxide))) / count(*) AS missing_rate FROM d GROUP BY wine_type
UNION ALL
SELECT wine_type, 'total_sulfur_dioxide' AS column_name, count(*) AS n_samples, count(*) FILTER (WHERE total_sulfur_dioxide IS NULL) AS n_null, count(*) FILTER (WHERE isnan(total_sulfur_dioxide)) AS n_nan, (count(*) FILTER (WHERE total_sulfur_dioxide IS NULL) + count(*) FILTER (WHERE isnan(total_sulfur_dioxide))) / count(*) AS missing_rate FROM d GROUP BY wine_type
UNION ALL
SELECT wine_type, 'density' AS column_name, count(*) AS n_samples, count(*) FILTER (WHERE density IS NULL) AS n_null, count(*) FILTER (WHERE isnan(density)) AS n_nan, (count(*) FILTER (WHERE density IS NULL) + count(*) FILTER (WHERE isnan(density))) / count(*) AS missing_rate FROM d GROUP BY wine_type
UNION ALL
SELECT wine_type, 'pH' AS column_name, count(*) AS n_samples, count(*) FILTER (WHERE pH IS NULL) AS n_null, count(*) FILTER (WHERE isnan(pH)) AS n_nan, (count(*) FILTER (WHERE pH IS NULL) + count(*) FILTER (WHERE isnan(pH))) / count(*) AS missing_rate FROM d GROUP BY wine_type
UNION ALL
SELECT wine_type, 'sulphates' AS column_name, count(*) AS n_samples, count(*) FILTER (WHERE sulphates IS NULL) AS n_null, count(*) FILTER (WHERE isnan(sulphates)) AS n_nan, (count(*) FILTER (WHERE sulphates IS NULL) + count(*) FILTER (WHERE isnan(sulphates))) / count(*) AS missing_rate FROM d GROUP BY wine_type
UNION ALL
SELECT wine_type, 'alcohol' AS column_name, count(*) AS n_samples, count(*) FILTER (WHERE alcohol IS NULL) AS n_null, count(*) FILTER (WHERE isnan(alcohol)) AS n_nan, (count(*) FILTER (WHERE alcohol IS NULL) + count(*) FILTER (WHERE isnan(alcohol))) / count(*) AS missing_rate FROM d GROUP BY wine_type
UNION ALL
SELECT wine_type, 'quality' AS column_name, count(*) AS n_samples, count(*) FILTER (WHERE quality IS NULL) AS n_null, 0 AS n_nan, (count(*) FILTER (WHERE quality IS NULL) + 0) / count(*) AS missing_rate FROM d GROUP BY wine_type
