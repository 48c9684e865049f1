-- Pearson correlation of mean ranks for every two variables.
WITH s AS (SELECT * FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1),
v AS (SELECT sample_id, fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide,
             density, "pH", sulphates, alcohol, (wine_type = 'red')::INT::DOUBLE AS is_red, coalesce(quality >= 7, false)::INT::DOUBLE AS label FROM s),
l AS (SELECT * FROM (UNPIVOT v ON COLUMNS(* EXCLUDE (sample_id)) INTO NAME name VALUE value) WHERE NOT isnan(value)),
k AS (SELECT sample_id FROM l GROUP BY sample_id HAVING count(*) = 13),
r AS (SELECT sample_id, name, rank() OVER (PARTITION BY name ORDER BY value) + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS r
      FROM l SEMI JOIN k USING (sample_id))
SELECT a.name AS variable_a, b.name AS variable_b, CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM r a JOIN r b ON a.sample_id = b.sample_id AND encode(a.name) < encode(b.name) GROUP BY ALL
