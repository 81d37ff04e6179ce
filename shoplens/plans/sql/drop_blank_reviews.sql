-- Reviews whose title or content holds more than white space.
SELECT product_id, position, user_id, rating, title, content FROM reviews
WHERE NOT (regexp_full_match(coalesce(title, ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_full_match(coalesce(content, ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))
