-- Word counts per top category and month beside the previous calendar month.
WITH stop AS (
    SELECT DISTINCT regexp_replace(word, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS word FROM stopword_lists WHERE regexp_replace(word, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
), stoplist AS (
    SELECT coalesce(list(word), []) AS words FROM stop
), w AS (
    SELECT category1, CAST(date_trunc('month', review_date) AS DATE) AS month, unnest(regexp_extract_all(content, '[\x{AC00}-\x{D7A3}]+')) AS word
    FROM reviews WHERE category1 IS NOT NULL
), c AS (
    SELECT category1, month, word, count(*) AS n FROM w
    WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop) GROUP BY ALL
)
SELECT c.category1, c.month, c.word, c.n, coalesce(p.n, 0) AS prev_n, c.n - coalesce(p.n, 0) AS change
FROM c LEFT JOIN c p ON p.category1 = c.category1 AND p.word = c.word
                    AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
