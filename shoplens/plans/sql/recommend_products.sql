-- Per customer, ten unreviewed products of their top ten subcategories, by product score.
WITH named AS (
    SELECT *, split_part(product_name, ',', 1) AS base_name FROM products WHERE product_name IS NOT NULL
), catalog AS (
    SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY base_name
        ORDER BY crawled_at, category_url, listing_page, card_pos, product_id) = 1
), kept AS (
    SELECT * FROM reviews
    WHERE user_id IS NOT NULL AND category1 IS NOT NULL AND category2 IS NOT NULL
      AND replace(category2, ' ', '') IN (
          SELECT replace(category2, ' ', '') FROM catalog WHERE category2 IS NOT NULL)
), stats AS (
    SELECT user_id, category1, category2, avg(rating) AS avg_rating, count(rating) AS review_count
    FROM kept GROUP BY user_id, category1, category2 HAVING count(rating) > 0
), cat_scores AS (
    SELECT *, review_count * avg_rating + avg_rating * avg(avg_rating) OVER (PARTITION BY user_id) AS cat_score
    FROM stats
), cats AS (
    SELECT user_id, category1, category2, row_number() OVER (PARTITION BY user_id
        ORDER BY cat_score DESC, review_count DESC, category1, category2) AS cat_rank
    FROM cat_scores
), dim AS (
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
), cand AS (
    SELECT c.user_id, s.product_id, s.category1, s.category2, s.score, c.cat_rank
    FROM cats c JOIN scored s ON c.category1 = s.category1 AND c.category2 = s.category2
    WHERE c.cat_rank <= 10
      AND NOT EXISTS (SELECT 1 FROM reviews r WHERE r.user_id = c.user_id AND r.product_id = s.product_id)
), best AS (
    SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY cat_rank) = 1
)
SELECT user_id, CAST(rnk AS INTEGER) AS rank, product_id, category1, category2, score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, cat_rank, product_id) AS rnk
      FROM best)
WHERE rnk <= 10
