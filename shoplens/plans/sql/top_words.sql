-- Top twenty words per subcategory of the matched products.
WITH dim AS (
    SELECT * FROM products
    WHERE category1 IN (SELECT category1 FROM products WHERE category1 IS NOT NULL
                        GROUP BY category1 HAVING count(*) >= 2)
), stop AS (
    SELECT DISTINCT regexp_replace(word, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS word FROM stopword_lists WHERE regexp_replace(word, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
), stoplist AS (
    SELECT coalesce(list(word), []) AS words FROM stop
), mart AS (
    SELECT d.category1, d.category2, r.content FROM reviews r JOIN dim d ON r.product_url = d.product_url
    WHERE r.category1 IN (SELECT category1 FROM dim)
), w AS (
    SELECT category1, category2, unnest(regexp_extract_all(content, '[\x{AC00}-\x{D7A3}]+')) AS word FROM mart
), c AS (
    SELECT category1, category2, word, count(*) AS n FROM w
    WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop) GROUP BY ALL
)
SELECT category1, category2, CAST(rnk AS INTEGER) AS rank, word, n FROM (
    SELECT *, row_number() OVER (PARTITION BY category1, category2 ORDER BY n DESC, word) AS rnk FROM c
) WHERE rnk <= 20
