-- Distinct rated reviews per product folded into good, soso and bad.
SELECT product_id, count(*) FILTER (WHERE rating = 5) AS n_good, count(*) FILTER (WHERE rating = 4) AS n_soso,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 3) AS n_bad
FROM (SELECT DISTINCT * FROM reviews WHERE rating IS NOT NULL) GROUP BY product_id
