-- Mean and count of non-null ratings per customer and subcategory.
SELECT user_id, category1, category2, avg(rating) AS avg_rating, count(rating) AS review_count
FROM reviews
WHERE user_id IS NOT NULL AND category1 IS NOT NULL AND category2 IS NOT NULL
GROUP BY user_id, category1, category2
HAVING count(rating) > 0
