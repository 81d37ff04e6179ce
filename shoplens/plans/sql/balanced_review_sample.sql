-- Two-pass class-balanced review sample of the planned products.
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
), rated AS (
    SELECT DISTINCT * FROM reviews
    WHERE rating IS NOT NULL AND product_id IN (SELECT product_id FROM plan)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, rating ORDER BY position NULLS FIRST, user_id NULLS FIRST, reviewer_name NULLS FIRST, title NULLS FIRST, content NULLS FIRST, helpful_count NULLS FIRST, review_date NULLS FIRST, has_image NULLS FIRST) AS star_pos,
           count(*) OVER (PARTITION BY product_id, rating) AS n_star
    FROM rated
), counts AS (
    SELECT product_id, count(*) FILTER (WHERE rating = 5) AS n_good, count(*) FILTER (WHERE rating = 4) AS n_soso,
           count(*) FILTER (WHERE rating BETWEEN 1 AND 3) AS n_bad
    FROM rated GROUP BY product_id
), anchors AS (
    SELECT product_id,
           CASE WHEN n_good <= n_soso AND n_good <= n_bad THEN 'good' WHEN n_soso <= n_bad THEN 'soso' ELSE 'bad' END AS anchor,
           least(n_good, n_soso, n_bad, 42) AS m
    FROM counts
), classed AS (
    SELECT r.*, a.anchor, a.m,
           CASE WHEN rating = 5 THEN 'good' WHEN rating = 4 THEN 'soso' WHEN rating BETWEEN 1 AND 3 THEN 'bad' END AS rating_class,
           regexp_full_match(coalesce(title, ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_full_match(coalesce(content, ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AS blank
    FROM ranked r JOIN anchors a USING (product_id)
    WHERE a.m >= 15
), anchor_rows AS (
    SELECT * FROM classed
    WHERE rating_class = anchor AND NOT blank
      AND star_pos <= CASE WHEN rating_class = 'bad' THEN 5 * ceil(least(floor(m / 3), n_star) / 5.0)
                           ELSE 5 * ceil(m / 5.0) END
), kept AS (
    SELECT product_id, count(*) AS f FROM anchor_rows GROUP BY product_id HAVING count(*) > 5
), other_rows AS (
    SELECT c.*, k.f FROM classed c JOIN kept k USING (product_id)
    WHERE c.rating_class IS NOT NULL AND c.rating_class <> c.anchor AND NOT c.blank
      AND c.star_pos <= CASE WHEN c.rating_class = 'bad' THEN 5 * ceil(least(floor(k.f / 3), c.n_star) / 5.0)
                             ELSE 5 * ceil(k.f / 5.0) END
)
SELECT product_id, rating_class, rating, position, user_id, reviewer_name, title, content, helpful_count, review_date, has_image FROM anchor_rows WHERE product_id IN (SELECT product_id FROM kept)
UNION ALL
SELECT product_id, rating_class, rating, position, user_id, reviewer_name, title, content, helpful_count, review_date, has_image FROM other_rows
