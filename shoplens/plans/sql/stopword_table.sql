-- Distinct trimmed stopwords and the number of lists holding each.
SELECT word, count(DISTINCT list_name) AS n_lists FROM (
    SELECT list_name, regexp_replace(word, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS word FROM stopword_lists
) WHERE word <> '' GROUP BY word
