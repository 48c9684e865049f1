-- One row per sample with the number of stored copies.
SELECT d.*, c.n_copies
FROM (SELECT * FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) d JOIN (SELECT sample_id, count(*) AS n_copies FROM wine_samples GROUP BY sample_id) c USING (sample_id)
