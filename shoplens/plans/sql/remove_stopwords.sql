-- Token arrays without stopwords and one-character tokens.
WITH stop AS (
    SELECT DISTINCT regexp_replace(word, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS word FROM stopword_lists WHERE regexp_replace(word, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
), stoplist AS (
    SELECT coalesce(list(word), []) AS words FROM stop
)
SELECT t.content, list_filter(list_filter(regexp_split_to_array(regexp_replace(t.content, '[^\x{AC00}-\x{D7A3}\x{1100}-\x{11FF}\x{3130}-\x{318F}\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: x <> ''), lambda x: length(x) >= 2 AND NOT list_contains(s.words, x)) AS tokens
FROM (SELECT DISTINCT content FROM reviews WHERE content IS NOT NULL) t, stoplist s
