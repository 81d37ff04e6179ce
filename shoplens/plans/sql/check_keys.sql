-- Duplicate product ids among listings and review product ids without a listing.
SELECT 'duplicate_key' AS kind, product_id AS key_value, count(*) AS rows
FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'missing_parent', product_id, count(*)
FROM reviews WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
