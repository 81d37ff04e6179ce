-- Names without NBSP; titles and bodies trimmed and on one line.
SELECT product_id, position, replace(reviewer_name, chr(160), '') AS reviewer_name,
       nullif(regexp_replace(regexp_replace(title, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\r\n|\n|\r', ' ', 'g'), '') AS title,
       nullif(regexp_replace(regexp_replace(content, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\r\n|\n|\r', ' ', 'g'), '') AS content
FROM reviews
