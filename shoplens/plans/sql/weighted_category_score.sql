-- Every customer-subcategory pair scored v*r + r*C, C the customer's mean of means.
WITH stats AS (
    SELECT user_id, category1, category2, avg(rating) AS avg_rating, count(rating) AS review_count
    FROM reviews
    WHERE user_id IS NOT NULL AND category1 IS NOT NULL AND category2 IS NOT NULL
    GROUP BY user_id, category1, category2
    HAVING count(rating) > 0
)
SELECT user_id, category1, category2, avg_rating, review_count,
       avg(avg_rating) OVER (PARTITION BY user_id) AS user_mean,
       review_count * avg_rating + avg_rating * avg(avg_rating) OVER (PARTITION BY user_id) AS score
FROM stats
