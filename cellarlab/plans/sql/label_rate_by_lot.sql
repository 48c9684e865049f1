-- Share of high-quality samples per lot (surrounding white space removed, upper-cased).
SELECT upper(regexp_replace(lot_code, '^\s+|\s+$', '', 'g')) AS lot, count(*) AS n_samples,
       sum(CASE WHEN quality >= 7 THEN 1 ELSE 0 END) AS n_positive,
       sum(CASE WHEN quality >= 7 THEN 1 ELSE 0 END) / count(*) AS positive_rate,
       count(*) FILTER (WHERE quality IS NULL) AS n_null_quality
FROM (SELECT * FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) GROUP BY 1
