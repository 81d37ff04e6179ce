-- One customer's review history, without the reviewer's name, with stars.
SELECT user_id, product_name, category1, category2, rating,
       CASE WHEN rating = 5 THEN '★★★' WHEN rating = 4 THEN '★★' ELSE '★' END AS stars,
       title, content, review_date
FROM reviews WHERE user_id = 'cust1'
