-- Completeness gate over distinct samples: 11 measurements and the score.
WITH d AS (SELECT * FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1), m AS (SELECT count(*) AS n_samples,
  count(*) FILTER (WHERE NOT (NOT (isnan(coalesce(fixed_acidity,'nan'::double)) OR isnan(coalesce(volatile_acidity,'nan'::double)) OR isnan(coalesce(citric_acid,'nan'::double)) OR isnan(coalesce(residual_sugar,'nan'::double)) OR isnan(coalesce(chlorides,'nan'::double)) OR isnan(coalesce(free_sulfur_dioxide,'nan'::double)) OR isnan(coalesce(total_sulfur_dioxide,'nan'::double)) OR isnan(coalesce(density,'nan'::double)) OR isnan(coalesce(pH,'nan'::double)) OR isnan(coalesce(sulphates,'nan'::double)) OR isnan(coalesce(alcohol,'nan'::double)))) OR quality IS NULL) AS n_incomplete,
  list_sort(list_filter([
    CASE WHEN count(*) FILTER (WHERE fixed_acidity IS NULL OR isnan(fixed_acidity)) > 0 THEN 'fixed_acidity' END
    , CASE WHEN count(*) FILTER (WHERE volatile_acidity IS NULL OR isnan(volatile_acidity)) > 0 THEN 'volatile_acidity' END
    , CASE WHEN count(*) FILTER (WHERE citric_acid IS NULL OR isnan(citric_acid)) > 0 THEN 'citric_acid' END
    , CASE WHEN count(*) FILTER (WHERE residual_sugar IS NULL OR isnan(residual_sugar)) > 0 THEN 'residual_sugar' END
    , CASE WHEN count(*) FILTER (WHERE chlorides IS NULL OR isnan(chlorides)) > 0 THEN 'chlorides' END
    , CASE WHEN count(*) FILTER (WHERE free_sulfur_dioxide IS NULL OR isnan(free_sulfur_dioxide)) > 0 THEN 'free_sulfur_dioxide' END
    , CASE WHEN count(*) FILTER (WHERE total_sulfur_dioxide IS NULL OR isnan(total_sulfur_dioxide)) > 0 THEN 'total_sulfur_dioxide' END
    , CASE WHEN count(*) FILTER (WHERE density IS NULL OR isnan(density)) > 0 THEN 'density' END
    , CASE WHEN count(*) FILTER (WHERE pH IS NULL OR isnan(pH)) > 0 THEN 'pH' END
    , CASE WHEN count(*) FILTER (WHERE sulphates IS NULL OR isnan(sulphates)) > 0 THEN 'sulphates' END
    , CASE WHEN count(*) FILTER (WHERE alcohol IS NULL OR isnan(alcohol)) > 0 THEN 'alcohol' END
    , CASE WHEN count(*) FILTER (WHERE quality IS NULL) > 0 THEN 'quality' END], lambda x: x IS NOT NULL)) AS columns_with_missing
  FROM d)
SELECT n_samples, n_incomplete, columns_with_missing, n_incomplete = 0 AS passed FROM m
