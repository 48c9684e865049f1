-- Export lines that cannot be parsed, with the reason.
WITH h AS (
  SELECT file_name,
         list_transform(string_split(regexp_replace(line, '\r$', ''), ';'),
                        lambda x: replace(regexp_replace(x, '^"|"$', '', 'g'), ' ', '_')) AS names
  FROM raw_lines WHERE line_no = 1
), b AS (
  SELECT r.file_name, r.line_no, r.line, string_split(regexp_replace(r.line, '\r$', ''), ';') AS f, h.names
  FROM raw_lines r LEFT JOIN h USING (file_name)
  WHERE r.line_no <> 1 AND regexp_replace(r.line, '\r$', '') <> ''
), p AS (
  SELECT file_name, line_no, line, coalesce(len(f) = len(names), false) AS count_ok,
         trim(f[list_position(names, 'fixed_acidity')]) AS r_fixed_acidity,
         trim(f[list_position(names, 'volatile_acidity')]) AS r_volatile_acidity,
         trim(f[list_position(names, 'citric_acid')]) AS r_citric_acid,
         trim(f[list_position(names, 'residual_sugar')]) AS r_residual_sugar,
         trim(f[list_position(names, 'chlorides')]) AS r_chlorides,
         trim(f[list_position(names, 'free_sulfur_dioxide')]) AS r_free_sulfur_dioxide,
         trim(f[list_position(names, 'total_sulfur_dioxide')]) AS r_total_sulfur_dioxide,
         trim(f[list_position(names, 'density')]) AS r_density,
         trim(f[list_position(names, 'pH')]) AS r_pH,
         trim(f[list_position(names, 'sulphates')]) AS r_sulphates,
         trim(f[list_position(names, 'alcohol')]) AS r_alcohol,
         trim(f[list_position(names, 'quality')]) AS r_quality
  FROM b
), c AS (
  SELECT *, CASE WHEN NOT count_ok THEN 'field_count' WHEN (r_fixed_acidity IS NOT NULL AND r_fixed_acidity NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') AND (CASE WHEN r_fixed_acidity IS NULL OR r_fixed_acidity IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN NULL WHEN regexp_full_match(r_fixed_acidity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_fixed_acidity AS DOUBLE) END) IS NULL) OR (r_volatile_acidity IS NOT NULL AND r_volatile_acidity NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') AND (CASE WHEN r_volatile_acidity IS NULL OR r_volatile_acidity IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN NULL WHEN regexp_full_match(r_volatile_acidity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_volatile_acidity AS DOUBLE) END) IS NULL) OR (r_citric_acid IS NOT NULL AND r_citric_acid NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') AND (CASE WHEN r_citric_acid IS NULL OR r_citric_acid IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN NULL WHEN regexp_full_match(r_citric_acid, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_citric_acid AS DOUBLE) END) IS NULL) OR (r_residual_sugar IS NOT NULL AND r_residual_sugar NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') AND (CASE WHEN r_residual_sugar IS NULL OR r_residual_sugar IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN NULL WHEN regexp_full_match(r_residual_sugar, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_residual_sugar AS DOUBLE) END) IS NULL) OR (r_chlorides IS NOT NULL AND r_chlorides NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') AND (CASE WHEN r_chlorides IS NULL OR r_chlorides IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN NULL WHEN regexp_full_match(r_chlorides, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_chlorides AS DOUBLE) END) IS NULL) OR (r_free_sulfur_dioxide IS NOT NULL AND r_free_sulfur_dioxide NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') AND (CASE WHEN r_free_sulfur_dioxide IS NULL OR r_free_sulfur_dioxide IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN NULL WHEN regexp_full_match(r_free_sulfur_dioxide, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_free_sulfur_dioxide AS DOUBLE) END) IS NULL) OR (r_total_sulfur_dioxide IS NOT NULL AND r_total_sulfur_dioxide NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') AND (CASE WHEN r_total_sulfur_dioxide IS NULL OR r_total_sulfur_dioxide IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN NULL WHEN regexp_full_match(r_total_sulfur_dioxide, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_total_sulfur_dioxide AS DOUBLE) END) IS NULL) OR (r_density IS NOT NULL AND r_density NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') AND (CASE WHEN r_density IS NULL OR r_density IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN NULL WHEN regexp_full_match(r_density, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_density AS DOUBLE) END) IS NULL) OR (r_pH IS NOT NULL AND r_pH NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') AND (CASE WHEN r_pH IS NULL OR r_pH IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN NULL WHEN regexp_full_match(r_pH, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_pH AS DOUBLE) END) IS NULL) OR (r_sulphates IS NOT NULL AND r_sulphates NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') AND (CASE WHEN r_sulphates IS NULL OR r_sulphates IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN NULL WHEN regexp_full_match(r_sulphates, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_sulphates AS DOUBLE) END) IS NULL) OR (r_alcohol IS NOT NULL AND r_alcohol NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') AND (CASE WHEN r_alcohol IS NULL OR r_alcohol IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN NULL WHEN regexp_full_match(r_alcohol, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_alcohol AS DOUBLE) END) IS NULL) OR (r_quality IS NOT NULL AND r_quality NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') AND (CASE WHEN r_quality IS NULL OR r_quality IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN NULL WHEN regexp_full_match(r_quality, '[+-]?[0-9]+') THEN TRY_CAST(r_quality AS INTEGER) END) IS NULL) THEN 'bad_value' END AS reason FROM p
)
SELECT file_name, line_no, line, reason FROM c WHERE reason IS NOT NULL
