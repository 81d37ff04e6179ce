-- Listing rows whose top category occurs on at least two listing rows.
SELECT product_id, product_name, product_url, category1, category2, category_url
FROM products
WHERE category1 IN (SELECT category1 FROM products WHERE category1 IS NOT NULL
                    GROUP BY category1 HAVING count(*) >= 2)
