-- One row per product card of stored listing pages.
WITH counted AS (
    SELECT * FROM shop_pages WHERE status = 200 AND html IS NOT NULL AND html <> ''
), listing AS (
    SELECT *, regexp_extract(url, '^(.*/np/categories/[^/?]+)\?page=([0-9]+)$', 1) AS category_url,
           TRY_CAST(regexp_extract(url, '^(.*/np/categories/[^/?]+)\?page=([0-9]+)$', 2) AS INTEGER) AS page_no
    FROM counted WHERE regexp_matches(url, '^(.*/np/categories/[^/?]+)\?page=([0-9]+)$')
), cards AS (
    SELECT page_id, unnest(regexp_extract_all(html, '(?s)<li\b[^>]*class="(?:[^"]*\s)?card(?:\s[^"]*)?"[^>]*>.*?</li>', 0)) AS card, generate_subscripts(regexp_extract_all(html, '(?s)<li\b[^>]*class="(?:[^"]*\s)?card(?:\s[^"]*)?"[^>]*>.*?</li>', 0), 1) AS card_no FROM listing
)
SELECT page_id, CAST(card_no AS INTEGER) AS card_no, TRY_CAST(CASE WHEN regexp_matches(card, '(?s)<li\b[^>]*\bdata-pid="([^"]*)"') THEN regexp_extract(card, '(?s)<li\b[^>]*\bdata-pid="([^"]*)"', 1) END AS BIGINT) AS product_id,
       replace(replace(replace(replace(replace(replace(CASE WHEN starts_with(CASE WHEN regexp_matches(card, '(?s)<a\b[^>]*\bhref="([^"]*)"') THEN regexp_extract(card, '(?s)<a\b[^>]*\bhref="([^"]*)"', 1) END, '/') THEN 'https://shop.example' || CASE WHEN regexp_matches(card, '(?s)<a\b[^>]*\bhref="([^"]*)"') THEN regexp_extract(card, '(?s)<a\b[^>]*\bhref="([^"]*)"', 1) END ELSE CASE WHEN regexp_matches(card, '(?s)<a\b[^>]*\bhref="([^"]*)"') THEN regexp_extract(card, '(?s)<a\b[^>]*\bhref="([^"]*)"', 1) END END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&') AS product_url,
       replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(card, '(?s)<div\b[^>]*class="(?:[^"]*\s)?card-name(?:\s[^"]*)?"[^>]*>(.*?)</div>') THEN regexp_extract(card, '(?s)<div\b[^>]*class="(?:[^"]*\s)?card-name(?:\s[^"]*)?"[^>]*>(.*?)</div>', 1) END, '(?s)<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&') AS product_name,
       TRY_CAST(trim(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(card, '(?s)<em\b[^>]*class="(?:[^"]*\s)?card-score(?:\s[^"]*)?"[^>]*>(.*?)</em>') THEN regexp_extract(card, '(?s)<em\b[^>]*class="(?:[^"]*\s)?card-score(?:\s[^"]*)?"[^>]*>(.*?)</em>', 1) END, '(?s)<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&')) AS DOUBLE) AS rating,
       CASE WHEN regexp_full_match(trim(translate(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(card, '(?s)<span\b[^>]*class="(?:[^"]*\s)?card-count(?:\s[^"]*)?"[^>]*>(.*?)</span>') THEN regexp_extract(card, '(?s)<span\b[^>]*class="(?:[^"]*\s)?card-count(?:\s[^"]*)?"[^>]*>(.*?)</span>', 1) END, '(?s)<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'), '(),', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(translate(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(card, '(?s)<span\b[^>]*class="(?:[^"]*\s)?card-count(?:\s[^"]*)?"[^>]*>(.*?)</span>') THEN regexp_extract(card, '(?s)<span\b[^>]*class="(?:[^"]*\s)?card-count(?:\s[^"]*)?"[^>]*>(.*?)</span>', 1) END, '(?s)<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'), '(),', '')) AS BIGINT) END AS review_count
FROM cards
