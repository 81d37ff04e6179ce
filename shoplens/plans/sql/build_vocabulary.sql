-- Vocabulary of the training texts numbered by falling frequency, then first appearance.
WITH stop AS (
    SELECT DISTINCT regexp_replace(word, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS word FROM stopword_lists WHERE regexp_replace(word, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
), stoplist AS (
    SELECT coalesce(list(word), []) AS words FROM stop
), corpus AS (
    SELECT product_id, rating, position, content, CASE WHEN rating = 5 THEN 2 WHEN rating = 4 THEN 1 WHEN rating BETWEEN 1 AND 3 THEN 0 END AS label
    FROM reviews WHERE rating IS NOT NULL AND NOT regexp_full_match(coalesce(content, ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
), texts AS (
    SELECT c.content, c.product_id, c.rating, c.position, c.label, CASE WHEN b < 64 THEN 'train' WHEN b < 80 THEN 'validation' ELSE 'test' END AS split,
           list_filter(list_filter(regexp_split_to_array(regexp_replace(c.content, '[^\x{AC00}-\x{D7A3}\x{1100}-\x{11FF}\x{3130}-\x{318F}\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: x <> ''), lambda x: length(x) >= 2 AND NOT list_contains(s.words, x)) AS tokens
    FROM (SELECT *, CAST(('0x' || substr(md5('42:' || content), 1, 8)) AS BIGINT) % 100 AS b FROM corpus
          QUALIFY row_number() OVER (PARTITION BY content ORDER BY product_id, rating, position) = 1) c,
         stoplist s
), occ AS (
    SELECT content, product_id, rating, position, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS pos
    FROM texts WHERE split IN ('train', 'validation')
), firsts AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS freq FROM occ
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY product_id, rating, position, content, pos) = 1
), vocab AS (
    SELECT word, freq, CAST(row_number() OVER (ORDER BY freq DESC, product_id, rating, position, content, pos) AS INTEGER) AS word_id
    FROM firsts WHERE freq >= 3
)
SELECT word, freq, word_id FROM vocab
