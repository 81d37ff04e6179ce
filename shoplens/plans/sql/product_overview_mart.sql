-- Product statistics with name and categories, one row per product dimension row.
WITH dim AS (
    SELECT * FROM products
    WHERE category1 IN (SELECT category1 FROM products WHERE category1 IS NOT NULL
                        GROUP BY category1 HAVING count(*) >= 2)
), typed AS (
    SELECT *, regexp_replace(translate(review_count_text, '(),', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
    FROM dim
)
SELECT product_id, product_rating,
       CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END AS review_count,
       product_name, category1, category2
FROM typed
