-- Binary high-quality label of every distinct sample.
SELECT sample_id, quality, CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS label
FROM (SELECT * FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1)
