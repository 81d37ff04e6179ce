-- Distinct corpus texts and their hash-based split.
WITH corpus AS (
    SELECT product_id, rating, position, content, CASE WHEN rating = 5 THEN 2 WHEN rating = 4 THEN 1 WHEN rating BETWEEN 1 AND 3 THEN 0 END AS label
    FROM reviews WHERE rating IS NOT NULL AND NOT regexp_full_match(coalesce(content, ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
)
SELECT content, CASE WHEN b < 64 THEN 'train' WHEN b < 80 THEN 'validation' ELSE 'test' END AS split FROM (SELECT DISTINCT content, CAST(('0x' || substr(md5('42:' || content), 1, 8)) AS BIGINT) % 100 AS b FROM corpus)
