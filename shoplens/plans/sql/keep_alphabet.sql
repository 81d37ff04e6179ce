-- Review text with only Hangul letters and white space kept.
SELECT product_id, position, content, regexp_replace(content, '[^\x{AC00}-\x{D7A3}\x{1100}-\x{11FF}\x{3130}-\x{318F}\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS kept_text FROM reviews WHERE content IS NOT NULL
