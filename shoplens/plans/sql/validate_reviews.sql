-- Review form limits on trimmed title and content.
SELECT product_id, position, len(reasons) = 0 AS valid, reasons FROM (
    SELECT product_id, position,
           list_filter([CASE WHEN length(coalesce(regexp_replace(title, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')) < 2 THEN 'title_short' END,
                        CASE WHEN length(coalesce(regexp_replace(title, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')) > 40 THEN 'title_long' END,
                        CASE WHEN length(coalesce(regexp_replace(content, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')) < 5 THEN 'content_short' END], lambda x: x IS NOT NULL) AS reasons
    FROM reviews)
