-- The five distinct samples with the smallest key.
SELECT * FROM (SELECT * FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) ORDER BY sample_id LIMIT 5
