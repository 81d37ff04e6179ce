-- Per subcategory, the twenty words that lead most among bad reviews, and among good ones.
WITH dim AS (
    SELECT * FROM products
    WHERE category1 IN (SELECT category1 FROM products WHERE category1 IS NOT NULL
                        GROUP BY category1 HAVING count(*) >= 2)
), stop AS (
    SELECT DISTINCT regexp_replace(word, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS word FROM stopword_lists WHERE regexp_replace(word, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
), stoplist AS (
    SELECT coalesce(list(word), []) AS words FROM stop
), mart AS (
    SELECT d.category1, d.category2, r.content, CASE WHEN r.rating = 5 THEN 'good' WHEN r.rating BETWEEN 1 AND 3 THEN 'bad' END AS side
    FROM reviews r JOIN dim d ON r.product_url = d.product_url
    WHERE r.category1 IN (SELECT category1 FROM dim) AND r.rating IN (1, 2, 3, 5) AND d.product_id IS NOT NULL
), sizes AS (
    SELECT category1, category2, count(*) FILTER (side = 'good') AS good_rows, count(*) FILTER (side = 'bad') AS bad_rows
    FROM mart GROUP BY ALL
), w AS (
    SELECT category1, category2, side, unnest(list_distinct(regexp_extract_all(content, '[\x{AC00}-\x{D7A3}]+'))) AS word FROM mart
), c AS (
    SELECT category1, category2, word, count(*) FILTER (side = 'good') AS good, count(*) FILTER (side = 'bad') AS bad FROM w
    WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop) GROUP BY ALL
), sides AS (
    SELECT category1, category2, 'good' AS side, word, good AS n_rows, good * bad_rows - bad * good_rows AS ahead,
           good / good_rows - bad / bad_rows AS lead
    FROM c JOIN sizes USING (category1, category2) WHERE good_rows > 0 AND bad_rows > 0
    UNION ALL
    SELECT category1, category2, 'bad', word, bad, bad * good_rows - good * bad_rows, bad / bad_rows - good / good_rows
    FROM c JOIN sizes USING (category1, category2) WHERE good_rows > 0 AND bad_rows > 0
)
SELECT category1, category2, side, CAST(rnk AS INTEGER) AS rank, word, n_rows, lead FROM (
    SELECT *, row_number() OVER (PARTITION BY category1, category2, side ORDER BY ahead DESC, word) AS rnk FROM sides WHERE ahead > 0
) WHERE rnk <= 20
