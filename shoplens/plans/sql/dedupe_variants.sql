-- First catalog listing per base product name (name up to its first comma).
SELECT base_name, product_id, product_name, category1, category2 FROM (
    SELECT *, split_part(product_name, ',', 1) AS base_name FROM products WHERE product_name IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY base_name
    ORDER BY crawled_at, category_url, listing_page, card_pos, product_id) = 1
