-- First fifteen well-reviewed products of each listing, in listing order.
WITH typed AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_replace(translate(review_count_text, '(),', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(translate(review_count_text, '(),', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END AS review_count FROM products
), firsts AS (
    SELECT * FROM typed WHERE review_count >= 45
    QUALIFY row_number() OVER (PARTITION BY category_url, product_id
                               ORDER BY listing_page, card_pos, product_id) = 1
), plan AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY category_url
                                     ORDER BY listing_page, card_pos, product_id) AS place
        FROM firsts) WHERE place <= 15
)
SELECT category_url, CAST(place AS INTEGER) AS place, product_id, product_url, product_name, category1, category2 FROM plan
