-- Category tree from stored menu pages, without the 'more' links.
WITH counted AS (
    SELECT * FROM shop_pages WHERE status = 200 AND html IS NOT NULL AND html <> ''
), items AS (
    SELECT unnest(regexp_extract_all(html, '(?s)<li\b[^>]*class="(?:[^"]*\s)?lv1-item(?:\s[^"]*)?"[^>]*>.*?</ul>', 0)) AS item FROM counted WHERE regexp_matches(url, '/np/categories$')
), kids AS (
    SELECT regexp_replace(CASE WHEN regexp_matches(item, '(?s)<a\b[^>]*class="(?:[^"]*\s)?lv1-link(?:\s[^"]*)?"[^>]*>(.*?)</a>') THEN regexp_extract(item, '(?s)<a\b[^>]*class="(?:[^"]*\s)?lv1-link(?:\s[^"]*)?"[^>]*>(.*?)</a>', 1) END, '(?s)<[^>]*>', '', 'g') AS category1, unnest(regexp_extract_all(item, '(?s)<li\b[^>]*class="(?:[^"]*\s)?lv2(?:\s[^"]*)?"[^>]*>.*?</li>', 0)) AS kid FROM items
)
SELECT DISTINCT replace(replace(replace(replace(replace(replace(category1, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&') AS category1, replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(kid, '(?s)<a\b[^>]*>(.*?)</a>') THEN regexp_extract(kid, '(?s)<a\b[^>]*>(.*?)</a>', 1) END, '(?s)<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&') AS category2,
       replace(replace(replace(replace(replace(replace(CASE WHEN starts_with(CASE WHEN regexp_matches(kid, '(?s)<a\b[^>]*\bhref="([^"]*)"') THEN regexp_extract(kid, '(?s)<a\b[^>]*\bhref="([^"]*)"', 1) END, '/') THEN 'https://shop.example' || CASE WHEN regexp_matches(kid, '(?s)<a\b[^>]*\bhref="([^"]*)"') THEN regexp_extract(kid, '(?s)<a\b[^>]*\bhref="([^"]*)"', 1) END ELSE CASE WHEN regexp_matches(kid, '(?s)<a\b[^>]*\bhref="([^"]*)"') THEN regexp_extract(kid, '(?s)<a\b[^>]*\bhref="([^"]*)"', 1) END END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&') AS category_url
FROM kids WHERE NOT regexp_matches(kid, '^<li\b[^>]*class="(?:[^"]*\s)?more(?:\s[^"]*)?"')
