-- Equal-width 20-bin histogram of each measurement over its observed range.
WITH d AS (SELECT * FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1), v AS (
  SELECT 'fixed_acidity' AS feature, fixed_acidity AS value FROM d WHERE fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity)
  UNION ALL
  SELECT 'volatile_acidity' AS feature, volatile_acidity AS value FROM d WHERE volatile_acidity IS NOT NULL AND NOT isnan(volatile_acidity)
  UNION ALL
  SELECT 'citric_acid' AS feature, citric_acid AS value FROM d WHERE citric_acid IS NOT NULL AND NOT isnan(citric_acid)
  UNION ALL
  SELECT 'residual_sugar' AS feature, residual_sugar AS value FROM d WHERE residual_sugar IS NOT NULL AND NOT isnan(residual_sugar)
  UNION ALL
  SELECT 'chlorides' AS feature, chlorides AS value FROM d WHERE chlorides IS NOT NULL AND NOT isnan(chlorides)
  UNION ALL
  SELECT 'free_sulfur_dioxide' AS feature, free_sulfur_dioxide AS value FROM d WHERE free_sulfur_dioxide IS NOT NULL AND NOT isnan(free_sulfur_dioxide)
  UNION ALL
  SELECT 'total_sulfur_dioxide' AS feature, total_sulfur_dioxide AS value FROM d WHERE total_sulfur_dioxide IS NOT NULL AND NOT isnan(total_sulfur_dioxide)
  UNION ALL
  SELECT 'density' AS feature, density AS value FROM d WHERE density IS NOT NULL AND NOT isnan(density)
  UNION ALL
  SELECT 'pH' AS feature, pH AS value FROM d WHERE pH IS NOT NULL AND NOT isnan(pH)
  UNION ALL
  SELECT 'sulphates' AS feature, sulphates AS value FROM d WHERE sulphates IS NOT NULL AND NOT isnan(sulphates)
  UNION ALL
  SELECT 'alcohol' AS feature, alcohol AS value FROM d WHERE alcohol IS NOT NULL AND NOT isnan(alcohol)
), r AS (SELECT feature, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 20 AS w FROM v GROUP BY feature),
g AS (SELECT r.feature, b.bin, r.lo + (b.bin - 1) * r.w AS lower, r.lo + b.bin * r.w AS upper FROM r, (SELECT range::INTEGER AS bin FROM range(1, 21)) b),
c AS (SELECT v.feature, CASE WHEN r.w = 0 THEN 1 ELSE least(20, floor((v.value - r.lo) / r.w)::INTEGER + 1) END AS bin, count(*) AS n FROM v JOIN r USING (feature) GROUP BY ALL)
SELECT g.feature, g.bin, g.lower, g.upper, coalesce(c.n, 0) AS n_samples FROM g LEFT JOIN c USING (feature, bin)
