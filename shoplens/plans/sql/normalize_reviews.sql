-- Reviews linked to the subcategory id of their (top, sub) category pair.
WITH named AS (
    SELECT * FROM products WHERE category1 IS NOT NULL AND category2 IS NOT NULL
), top AS (
    SELECT category1, CAST(row_number() OVER (ORDER BY category1) AS BIGINT) AS category1_id
    FROM (SELECT DISTINCT category1 FROM named)
), sub AS (
    SELECT category1, category2, CAST(row_number() OVER (ORDER BY category1, category2) AS BIGINT) AS category2_id
    FROM (SELECT DISTINCT category1, category2 FROM named)
)
SELECT r.user_id, r.product_id, r.rating, r.content, s.category2_id
FROM reviews r JOIN sub s ON r.category1 = s.category1 AND r.category2 = s.category2
