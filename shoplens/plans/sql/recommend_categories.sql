-- Top ten subcategories per customer by v*r + r*C over catalog subcategories.
WITH named AS (
    SELECT *, split_part(product_name, ',', 1) AS base_name
    FROM products WHERE product_name IS NOT NULL
), catalog AS (
    SELECT * FROM named
    QUALIFY row_number() OVER (PARTITION BY base_name
        ORDER BY crawled_at, category_url, listing_page, card_pos, product_id) = 1
), keys AS (
    SELECT DISTINCT replace(category2, ' ', '') AS k FROM catalog WHERE category2 IS NOT NULL
), kept AS (
    SELECT * FROM reviews
    WHERE user_id IS NOT NULL AND category1 IS NOT NULL AND category2 IS NOT NULL
      AND replace(category2, ' ', '') IN (SELECT k FROM keys)
), stats AS (
    SELECT user_id, category1, category2, avg(rating) AS avg_rating, count(rating) AS review_count
    FROM kept GROUP BY user_id, category1, category2 HAVING count(rating) > 0
), scored AS (
    SELECT *, review_count * avg_rating + avg_rating * avg(avg_rating) OVER (PARTITION BY user_id) AS score
    FROM stats
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id
        ORDER BY score DESC, review_count DESC, category1, category2) AS rnk
    FROM scored
)
SELECT user_id, CAST(rnk AS INTEGER) AS rank, category1, category2, avg_rating, review_count, score
FROM ranked WHERE rnk <= 10
