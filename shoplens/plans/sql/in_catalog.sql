-- Reviews whose subcategory, spaces removed, is a subcategory of the de-duplicated catalog.
WITH catalog AS (
    SELECT * FROM (
        SELECT *, split_part(product_name, ',', 1) AS base_name FROM products WHERE product_name IS NOT NULL
    ) QUALIFY row_number() OVER (PARTITION BY base_name
        ORDER BY crawled_at, category_url, listing_page, card_pos, product_id) = 1
)
SELECT product_id, user_id, rating, category1, category2 FROM reviews
WHERE replace(category2, ' ', '') IN (
    SELECT replace(category2, ' ', '') FROM catalog WHERE category2 IS NOT NULL)
