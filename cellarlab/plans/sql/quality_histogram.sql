-- Distinct samples per taster score and wine type.
SELECT quality, wine_type, count(*) AS n_samples FROM (SELECT * FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) GROUP BY quality, wine_type
