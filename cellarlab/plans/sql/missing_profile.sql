-- Missing values (NULL, or NaN in double columns) per column over all stored rows.
WITH t AS (SELECT count(*) AS n_rows,
  count(*) FILTER (WHERE sample_id IS NULL) AS m_sample_id,
  count(*) FILTER (WHERE wine_type IS NULL) AS m_wine_type,
  count(*) FILTER (WHERE lot_code IS NULL) AS m_lot_code,
  count(*) FILTER (WHERE fixed_acidity IS NULL OR isnan(fixed_acidity)) AS m_fixed_acidity,
  count(*) FILTER (WHERE volatile_acidity IS NULL OR isnan(volatile_acidity)) AS m_volatile_acidity,
  count(*) FILTER (WHERE citric_acid IS NULL OR isnan(citric_acid)) AS m_citric_acid,
  count(*) FILTER (WHERE residual_sugar IS NULL OR isnan(residual_sugar)) AS m_residual_sugar,
  count(*) FILTER (WHERE chlorides IS NULL OR isnan(chlorides)) AS m_chlorides,
  count(*) FILTER (WHERE free_sulfur_dioxide IS NULL OR isnan(free_sulfur_dioxide)) AS m_free_sulfur_dioxide,
  count(*) FILTER (WHERE total_sulfur_dioxide IS NULL OR isnan(total_sulfur_dioxide)) AS m_total_sulfur_dioxide,
  count(*) FILTER (WHERE density IS NULL OR isnan(density)) AS m_density,
  count(*) FILTER (WHERE pH IS NULL OR isnan(pH)) AS m_pH,
  count(*) FILTER (WHERE sulphates IS NULL OR isnan(sulphates)) AS m_sulphates,
  count(*) FILTER (WHERE alcohol IS NULL OR isnan(alcohol)) AS m_alcohol,
  count(*) FILTER (WHERE quality IS NULL) AS m_quality,
  count(*) FILTER (WHERE measured_at IS NULL) AS m_measured_at,
  count(*) FILTER (WHERE loaded_at IS NULL) AS m_loaded_at,
  count(*) FILTER (WHERE tasting_note IS NULL) AS m_tasting_note FROM wine_samples)
SELECT 'sample_id' AS column_name, n_rows, m_sample_id AS n_missing, m_sample_id > 0 AS has_missing FROM t
UNION ALL
SELECT 'wine_type' AS column_name, n_rows, m_wine_type AS n_missing, m_wine_type > 0 AS has_missing FROM t
UNION ALL
SELECT 'lot_code' AS column_name, n_rows, m_lot_code AS n_missing, m_lot_code > 0 AS has_missing FROM t
UNION ALL
SELECT 'fixed_acidity' AS column_name, n_rows, m_fixed_acidity AS n_missing, m_fixed_acidity > 0 AS has_missing FROM t
UNION ALL
SELECT 'volatile_acidity' AS column_name, n_rows, m_volatile_acidity AS n_missing, m_volatile_acidity > 0 AS has_missing FROM t
UNION ALL
SELECT 'citric_acid' AS column_name, n_rows, m_citric_acid AS n_missing, m_citric_acid > 0 AS has_missing FROM t
UNION ALL
SELECT 'residual_sugar' AS column_name, n_rows, m_residual_sugar AS n_missing, m_residual_sugar > 0 AS has_missing FROM t
UNION ALL
SELECT 'chlorides' AS column_name, n_rows, m_chlorides AS n_missing, m_chlorides > 0 AS has_missing FROM t
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_name, n_rows, m_free_sulfur_dioxide AS n_missing, m_free_sulfur_dioxide > 0 AS has_missing FROM t
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_name, n_rows, m_total_sulfur_dioxide AS n_missing, m_total_sulfur_dioxide > 0 AS has_missing FROM t
UNION ALL
SELECT 'density' AS column_name, n_rows, m_density AS n_missing, m_density > 0 AS has_missing FROM t
UNION ALL
SELECT 'pH' AS column_name, n_rows, m_pH AS n_missing, m_pH > 0 AS has_missing FROM t
UNION ALL
SELECT 'sulphates' AS column_name, n_rows, m_sulphates AS n_missing, m_sulphates > 0 AS has_missing FROM t
UNION ALL
SELECT 'alcohol' AS column_name, n_rows, m_alcohol AS n_missing, m_alcohol > 0 AS has_missing FROM t
UNION ALL
SELECT 'quality' AS column_name, n_rows, m_quality AS n_missing, m_quality > 0 AS has_missing FROM t
UNION ALL
SELECT 'measured_at' AS column_name, n_rows, m_measured_at AS n_missing, m_measured_at > 0 AS has_missing FROM t
UNION ALL
SELECT 'loaded_at' AS column_name, n_rows, m_loaded_at AS n_missing, m_loaded_at > 0 AS has_missing FROM t
UNION ALL
SELECT 'tasting_note' AS column_name, n_rows, m_tasting_note AS n_missing, m_tasting_note > 0 AS has_missing FROM t
