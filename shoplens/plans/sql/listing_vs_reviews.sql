-- Card rating and review count per listed product beside its collected distinct rated reviews.
WITH cards AS (
    SELECT product_id,
           max(CASE WHEN regexp_full_match(regexp_replace(translate(review_count_text, '(),', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(translate(review_count_text, '(),', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END) AS listed_count
    FROM products GROUP BY product_id
), ratings AS (
    SELECT product_id, avg(product_rating) AS listed_rating
    FROM (SELECT DISTINCT product_id, product_rating FROM products WHERE product_rating IS NOT NULL)
    GROUP BY product_id
), seen AS (
    SELECT product_id, count(*) AS observed_count, avg(rating) AS observed_rating
    FROM (SELECT DISTINCT * FROM reviews WHERE rating IS NOT NULL) GROUP BY product_id
)
SELECT c.product_id, r.listed_rating, CAST(c.listed_count AS BIGINT) AS listed_count,
       coalesce(s.observed_count, 0) AS observed_count, s.observed_rating,
       CASE WHEN c.listed_count > 0 THEN coalesce(s.observed_count, 0) / c.listed_count END AS coverage,
       s.observed_rating - r.listed_rating AS rating_gap
FROM cards c LEFT JOIN ratings r USING (product_id) LEFT JOIN seen s USING (product_id)
