-- Star ratings to rating class and zero-based label.
SELECT product_id, position, rating,
       CASE WHEN rating = 5 THEN 'good' WHEN rating = 4 THEN 'soso' WHEN rating BETWEEN 1 AND 3 THEN 'bad' END AS rating_class,
       CASE WHEN rating = 5 THEN 2 WHEN rating = 4 THEN 1 WHEN rating BETWEEN 1 AND 3 THEN 0 END AS label
FROM reviews
