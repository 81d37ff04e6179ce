-- Top ten products per subcategory by v*r + r*C over the guest mart.
WITH dim AS (
    SELECT * FROM products
    WHERE category1 IN (SELECT category1 FROM products WHERE category1 IS NOT NULL
                        GROUP BY category1 HAVING count(*) >= 2)
), typed AS (
    SELECT *, regexp_replace(translate(review_count_text, '(),', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
    FROM dim
), guest AS (
    SELECT DISTINCT product_id, category1, category2, product_rating,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END AS review_count
    FROM typed
), rated AS (
    SELECT * FROM guest WHERE product_rating IS NOT NULL AND review_count IS NOT NULL
), sub AS (
    SELECT category1, category2, avg(r) AS c FROM (
        SELECT product_id, category1, category2, max(product_rating) AS r FROM rated GROUP BY ALL
    ) GROUP BY ALL
), scored AS (
    SELECT rated.*, review_count * product_rating + product_rating * c AS score
    FROM rated JOIN sub USING (category1, category2)
    QUALIFY row_number() OVER (PARTITION BY product_id, category1, category2
                               ORDER BY score DESC, review_count DESC) = 1
)
SELECT category1, category2, CAST(rnk AS INTEGER) AS rank, product_id, product_rating, review_count, score
FROM (SELECT *, row_number() OVER (PARTITION BY category1, category2
        ORDER BY score DESC, review_count DESC, product_id) AS rnk FROM scored)
WHERE rnk <= 10
