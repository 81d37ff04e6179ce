-- Nulls per column of products and reviews.
SELECT 'products' AS "table", 'product_id' AS "column", count(*) FILTER (WHERE product_id IS NULL) AS n_null, count(*) FILTER (WHERE product_id IS NULL) > 0 AS has_null FROM products
UNION ALL
SELECT 'products' AS "table", 'product_name' AS "column", count(*) FILTER (WHERE product_name IS NULL) AS n_null, count(*) FILTER (WHERE product_name IS NULL) > 0 AS has_null FROM products
UNION ALL
SELECT 'products' AS "table", 'product_url' AS "column", count(*) FILTER (WHERE product_url IS NULL) AS n_null, count(*) FILTER (WHERE product_url IS NULL) > 0 AS has_null FROM products
UNION ALL
SELECT 'products' AS "table", 'category1' AS "column", count(*) FILTER (WHERE category1 IS NULL) AS n_null, count(*) FILTER (WHERE category1 IS NULL) > 0 AS has_null FROM products
UNION ALL
SELECT 'products' AS "table", 'category2' AS "column", count(*) FILTER (WHERE category2 IS NULL) AS n_null, count(*) FILTER (WHERE category2 IS NULL) > 0 AS has_null FROM products
UNION ALL
SELECT 'products' AS "table", 'category_url' AS "column", count(*) FILTER (WHERE category_url IS NULL) AS n_null, count(*) FILTER (WHERE category_url IS NULL) > 0 AS has_null FROM products
UNION ALL
SELECT 'products' AS "table", 'review_count_text' AS "column", count(*) FILTER (WHERE review_count_text IS NULL) AS n_null, count(*) FILTER (WHERE review_count_text IS NULL) > 0 AS has_null FROM products
UNION ALL
SELECT 'products' AS "table", 'product_rating' AS "column", count(*) FILTER (WHERE product_rating IS NULL) AS n_null, count(*) FILTER (WHERE product_rating IS NULL) > 0 AS has_null FROM products
UNION ALL
SELECT 'products' AS "table", 'listing_page' AS "column", count(*) FILTER (WHERE listing_page IS NULL) AS n_null, count(*) FILTER (WHERE listing_page IS NULL) > 0 AS has_null FROM products
UNION ALL
SELECT 'products' AS "table", 'card_pos' AS "column", count(*) FILTER (WHERE card_pos IS NULL) AS n_null, count(*) FILTER (WHERE card_pos IS NULL) > 0 AS has_null FROM products
UNION ALL
SELECT 'products' AS "table", 'crawled_at' AS "column", count(*) FILTER (WHERE crawled_at IS NULL) AS n_null, count(*) FILTER (WHERE crawled_at IS NULL) > 0 AS has_null FROM products
UNION ALL
SELECT 'reviews', 'product_id', count(*) FILTER (WHERE product_id IS NULL), count(*) FILTER (WHERE product_id IS NULL) > 0 FROM reviews
UNION ALL
SELECT 'reviews', 'product_url', count(*) FILTER (WHERE product_url IS NULL), count(*) FILTER (WHERE product_url IS NULL) > 0 FROM reviews
UNION ALL
SELECT 'reviews', 'position', count(*) FILTER (WHERE position IS NULL), count(*) FILTER (WHERE position IS NULL) > 0 FROM reviews
UNION ALL
SELECT 'reviews', 'reviewer_name', count(*) FILTER (WHERE reviewer_name IS NULL), count(*) FILTER (WHERE reviewer_name IS NULL) > 0 FROM reviews
UNION ALL
SELECT 'reviews', 'user_id', count(*) FILTER (WHERE user_id IS NULL), count(*) FILTER (WHERE user_id IS NULL) > 0 FROM reviews
UNION ALL
SELECT 'reviews', 'rating', count(*) FILTER (WHERE rating IS NULL), count(*) FILTER (WHERE rating IS NULL) > 0 FROM reviews
UNION ALL
SELECT 'reviews', 'title', count(*) FILTER (WHERE title IS NULL), count(*) FILTER (WHERE title IS NULL) > 0 FROM reviews
UNION ALL
SELECT 'reviews', 'content', count(*) FILTER (WHERE content IS NULL), count(*) FILTER (WHERE content IS NULL) > 0 FROM reviews
UNION ALL
SELECT 'reviews', 'helpful_count', count(*) FILTER (WHERE helpful_count IS NULL), count(*) FILTER (WHERE helpful_count IS NULL) > 0 FROM reviews
UNION ALL
SELECT 'reviews', 'review_date', count(*) FILTER (WHERE review_date IS NULL), count(*) FILTER (WHERE review_date IS NULL) > 0 FROM reviews
UNION ALL
SELECT 'reviews', 'has_image', count(*) FILTER (WHERE has_image IS NULL), count(*) FILTER (WHERE has_image IS NULL) > 0 FROM reviews
UNION ALL
SELECT 'reviews', 'product_name', count(*) FILTER (WHERE product_name IS NULL), count(*) FILTER (WHERE product_name IS NULL) > 0 FROM reviews
UNION ALL
SELECT 'reviews', 'category1', count(*) FILTER (WHERE category1 IS NULL), count(*) FILTER (WHERE category1 IS NULL) > 0 FROM reviews
UNION ALL
SELECT 'reviews', 'category2', count(*) FILTER (WHERE category2 IS NULL), count(*) FILTER (WHERE category2 IS NULL) > 0 FROM reviews
UNION ALL
SELECT 'reviews', 'collected_at', count(*) FILTER (WHERE collected_at IS NULL), count(*) FILTER (WHERE collected_at IS NULL) > 0 FROM reviews
