-- Rows written per mart by a full refresh.
WITH dim AS (
    SELECT * FROM products
    WHERE category1 IN (SELECT category1 FROM products WHERE category1 IS NOT NULL
                        GROUP BY category1 HAVING count(*) >= 2)
), fact AS (
    SELECT r.*, d.product_id AS matched_id
    FROM (SELECT * FROM reviews WHERE category1 IN (SELECT category1 FROM dim)) r
    LEFT JOIN dim d ON r.product_url = d.product_url
)
SELECT 'rating_mart' AS mart, count(*) AS row_count FROM fact
UNION ALL SELECT 'member_mart', count(*) FROM fact
UNION ALL SELECT 'guest_mart', count(*) FROM dim
UNION ALL SELECT 'review_text_mart', count(*) FROM fact WHERE matched_id IS NOT NULL
UNION ALL SELECT 'product_overview_mart', count(*) FROM dim
