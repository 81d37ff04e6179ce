-- Distinct products with dense ids of their top category and (top, sub) category pair.
WITH named AS (
    SELECT * FROM products WHERE category1 IS NOT NULL AND category2 IS NOT NULL
), top AS (
    SELECT category1, CAST(row_number() OVER (ORDER BY category1) AS BIGINT) AS category1_id
    FROM (SELECT DISTINCT category1 FROM named)
), sub AS (
    SELECT category1, category2, CAST(row_number() OVER (ORDER BY category1, category2) AS BIGINT) AS category2_id
    FROM (SELECT DISTINCT category1, category2 FROM named)
)
SELECT DISTINCT n.product_id, n.product_name, n.product_url, t.category1_id, s.category2_id
FROM named n JOIN top t USING (category1) JOIN sub s USING (category1, category2)
