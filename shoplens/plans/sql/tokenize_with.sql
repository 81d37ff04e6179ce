-- Distinct review texts split on runs of white space (the default analyzer).
SELECT content, list_filter(regexp_split_to_array(content, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: x <> '') AS tokens
FROM (SELECT DISTINCT content FROM reviews WHERE content IS NOT NULL)
