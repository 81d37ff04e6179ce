-- Rows per input table, and reviews rows per top category.
SELECT 'categories' AS "table", 'all' AS bucket, CAST(NULL AS VARCHAR) AS category1, count(*) AS rows FROM categories
UNION ALL
SELECT 'products' AS "table", 'all' AS bucket, CAST(NULL AS VARCHAR) AS category1, count(*) AS rows FROM products
UNION ALL
SELECT 'reviews' AS "table", 'all' AS bucket, CAST(NULL AS VARCHAR) AS category1, count(*) AS rows FROM reviews
UNION ALL
SELECT 'shop_pages' AS "table", 'all' AS bucket, CAST(NULL AS VARCHAR) AS category1, count(*) AS rows FROM shop_pages
UNION ALL
SELECT 'case_feed' AS "table", 'all' AS bucket, CAST(NULL AS VARCHAR) AS category1, count(*) AS rows FROM case_feed
UNION ALL
SELECT 'region_stats' AS "table", 'all' AS bucket, CAST(NULL AS VARCHAR) AS category1, count(*) AS rows FROM region_stats
UNION ALL
SELECT 'facility_counts' AS "table", 'all' AS bucket, CAST(NULL AS VARCHAR) AS category1, count(*) AS rows FROM facility_counts
UNION ALL
SELECT 'dose_counts' AS "table", 'all' AS bucket, CAST(NULL AS VARCHAR) AS category1, count(*) AS rows FROM dose_counts
UNION ALL
SELECT 'stopword_lists' AS "table", 'all' AS bucket, CAST(NULL AS VARCHAR) AS category1, count(*) AS rows FROM stopword_lists
UNION ALL
SELECT 'reviews', 'category1', category1, count(*) FROM reviews GROUP BY category1
