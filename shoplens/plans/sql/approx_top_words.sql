-- Most frequent words per top category (exact counts meet any error bound).
WITH stop AS (
    SELECT DISTINCT regexp_replace(word, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS word FROM stopword_lists WHERE regexp_replace(word, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
), stoplist AS (
    SELECT coalesce(list(word), []) AS words FROM stop
), w AS (
    SELECT category1, unnest(regexp_extract_all(content, '[\x{AC00}-\x{D7A3}]+')) AS word FROM reviews WHERE category1 IS NOT NULL
), c AS (
    SELECT category1, word, count(*) AS n FROM w
    WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop) GROUP BY ALL
)
SELECT category1, CAST(rnk AS INTEGER) AS rank, word, n AS n_est FROM (
    SELECT *, row_number() OVER (PARTITION BY category1 ORDER BY n DESC, word) AS rnk FROM c
) WHERE rnk <= 20
