-- Smallest rating class per product and its quota capped at 42.
WITH counts AS (
    SELECT product_id, count(*) FILTER (WHERE rating = 5) AS n_good, count(*) FILTER (WHERE rating = 4) AS n_soso,
           count(*) FILTER (WHERE rating BETWEEN 1 AND 3) AS n_bad
    FROM (SELECT DISTINCT * FROM reviews WHERE rating IS NOT NULL) GROUP BY product_id
)
SELECT product_id,
       CASE WHEN n_good <= n_soso AND n_good <= n_bad THEN 'good' WHEN n_soso <= n_bad THEN 'soso' ELSE 'bad' END AS anchor,
       least(n_good, n_soso, n_bad) AS anchor_size, least(n_good, n_soso, n_bad, 42) AS m
FROM counts
