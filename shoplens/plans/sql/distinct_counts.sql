-- Exact distinct non-null values per reviews column.
SELECT 'product_id' AS "column", count(DISTINCT product_id) AS n_distinct FROM reviews
UNION ALL
SELECT 'product_url' AS "column", count(DISTINCT product_url) AS n_distinct FROM reviews
UNION ALL
SELECT 'position' AS "column", count(DISTINCT position) AS n_distinct FROM reviews
UNION ALL
SELECT 'reviewer_name' AS "column", count(DISTINCT reviewer_name) AS n_distinct FROM reviews
UNION ALL
SELECT 'user_id' AS "column", count(DISTINCT user_id) AS n_distinct FROM reviews
UNION ALL
SELECT 'rating' AS "column", count(DISTINCT rating) AS n_distinct FROM reviews
UNION ALL
SELECT 'title' AS "column", count(DISTINCT title) AS n_distinct FROM reviews
UNION ALL
SELECT 'content' AS "column", count(DISTINCT content) AS n_distinct FROM reviews
UNION ALL
SELECT 'helpful_count' AS "column", count(DISTINCT helpful_count) AS n_distinct FROM reviews
UNION ALL
SELECT 'review_date' AS "column", count(DISTINCT review_date) AS n_distinct FROM reviews
UNION ALL
SELECT 'has_image' AS "column", count(DISTINCT has_image) AS n_distinct FROM reviews
UNION ALL
SELECT 'product_name' AS "column", count(DISTINCT product_name) AS n_distinct FROM reviews
UNION ALL
SELECT 'category1' AS "column", count(DISTINCT category1) AS n_distinct FROM reviews
UNION ALL
SELECT 'category2' AS "column", count(DISTINCT category2) AS n_distinct FROM reviews
UNION ALL
SELECT 'collected_at' AS "column", count(DISTINCT collected_at) AS n_distinct FROM reviews
