-- Rows written per table by the page extraction load.
SELECT 'categories' AS name, count(*) AS row_count FROM (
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
)
UNION ALL SELECT 'product_cards', count(*) FROM (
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
)
UNION ALL SELECT 'star_counts', count(*) FROM (
WITH counted AS (
    SELECT * FROM shop_pages WHERE status = 200 AND html IS NOT NULL AND html <> ''
), rp AS (
    SELECT *, TRY_CAST(regexp_extract(url, '/vp/products/([0-9]+)/reviews\?star=([0-9]+)&page=([0-9]+)$', 1) AS BIGINT) AS product_id,
           TRY_CAST(regexp_extract(url, '/vp/products/([0-9]+)/reviews\?star=([0-9]+)&page=([0-9]+)$', 2) AS INTEGER) AS star_filter,
           TRY_CAST(regexp_extract(url, '/vp/products/([0-9]+)/reviews\?star=([0-9]+)&page=([0-9]+)$', 3) AS INTEGER) AS page_no
    FROM counted WHERE regexp_matches(url, '/vp/products/([0-9]+)/reviews\?star=([0-9]+)&page=([0-9]+)$')
), lis AS (
    SELECT page_id, product_id, unnest(regexp_extract_all(coalesce(CASE WHEN regexp_matches(html, '(?s)<ul\b[^>]*class="(?:[^"]*\s)?star-summary(?:\s[^"]*)?"[^>]*>(.*?)</ul>') THEN regexp_extract(html, '(?s)<ul\b[^>]*class="(?:[^"]*\s)?star-summary(?:\s[^"]*)?"[^>]*>(.*?)</ul>', 1) END, ''), '(?s)<li\b[^>]*data-star="[^"]*"[^>]*>.*?</li>', 0)) AS li FROM rp
)
SELECT page_id, product_id, TRY_CAST(CASE WHEN regexp_matches(li, '(?s)<li\b[^>]*\bdata-star="([^"]*)"') THEN regexp_extract(li, '(?s)<li\b[^>]*\bdata-star="([^"]*)"', 1) END AS INTEGER) AS star,
       CASE WHEN regexp_full_match(trim(translate(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(li, '(?s)<span\b[^>]*class="(?:[^"]*\s)?n(?:\s[^"]*)?"[^>]*>(.*?)</span>') THEN regexp_extract(li, '(?s)<span\b[^>]*class="(?:[^"]*\s)?n(?:\s[^"]*)?"[^>]*>(.*?)</span>', 1) END, '(?s)<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'), '(),', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(translate(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(li, '(?s)<span\b[^>]*class="(?:[^"]*\s)?n(?:\s[^"]*)?"[^>]*>(.*?)</span>') THEN regexp_extract(li, '(?s)<span\b[^>]*class="(?:[^"]*\s)?n(?:\s[^"]*)?"[^>]*>(.*?)</span>', 1) END, '(?s)<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'), '(),', '')) AS BIGINT) END AS n
FROM lis
)
UNION ALL SELECT 'page_reviews', count(*) FROM (
WITH counted AS (
    SELECT * FROM shop_pages WHERE status = 200 AND html IS NOT NULL AND html <> ''
), rp AS (
    SELECT *, TRY_CAST(regexp_extract(url, '/vp/products/([0-9]+)/reviews\?star=([0-9]+)&page=([0-9]+)$', 1) AS BIGINT) AS product_id,
           TRY_CAST(regexp_extract(url, '/vp/products/([0-9]+)/reviews\?star=([0-9]+)&page=([0-9]+)$', 2) AS INTEGER) AS star_filter,
           TRY_CAST(regexp_extract(url, '/vp/products/([0-9]+)/reviews\?star=([0-9]+)&page=([0-9]+)$', 3) AS INTEGER) AS page_no
    FROM counted WHERE regexp_matches(url, '/vp/products/([0-9]+)/reviews\?star=([0-9]+)&page=([0-9]+)$')
), arts AS (
    SELECT page_id, product_id, star_filter, page_no, unnest(regexp_extract_all(html, '(?s)<article\b[^>]*class="(?:[^"]*\s)?rv(?:\s[^"]*)?"[^>]*>.*?</article>', 0)) AS a,
           generate_subscripts(regexp_extract_all(html, '(?s)<article\b[^>]*class="(?:[^"]*\s)?rv(?:\s[^"]*)?"[^>]*>.*?</article>', 0), 1) AS position FROM rp
)
SELECT page_id, product_id, star_filter, page_no, CAST(position AS INTEGER) AS position,
       replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(a, '(?s)<span\b[^>]*class="(?:[^"]*\s)?rv-user(?:\s[^"]*)?"[^>]*>(.*?)</span>') THEN regexp_extract(a, '(?s)<span\b[^>]*class="(?:[^"]*\s)?rv-user(?:\s[^"]*)?"[^>]*>(.*?)</span>', 1) END, '(?s)<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&') AS reviewer_name,
       TRY_CAST(CASE WHEN regexp_matches(a, '(?s)<div\b[^>]*class="(?:[^"]*\s)?rv-star(?:\s[^"]*)?"[^>]*\bdata-rating="([^"]*)"') THEN regexp_extract(a, '(?s)<div\b[^>]*class="(?:[^"]*\s)?rv-star(?:\s[^"]*)?"[^>]*\bdata-rating="([^"]*)"', 1) END AS INTEGER) AS rating,
       CAST(try_strptime(trim(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(a, '(?s)<time\b[^>]*>(.*?)</time>') THEN regexp_extract(a, '(?s)<time\b[^>]*>(.*?)</time>', 1) END, '(?s)<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&')), '%Y.%m.%d') AS DATE) AS review_date,
       replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(a, '(?s)<h4\b[^>]*class="(?:[^"]*\s)?rv-title(?:\s[^"]*)?"[^>]*>(.*?)</h4>') THEN regexp_extract(a, '(?s)<h4\b[^>]*class="(?:[^"]*\s)?rv-title(?:\s[^"]*)?"[^>]*>(.*?)</h4>', 1) END, '(?s)<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&') AS title,
       replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(CASE WHEN regexp_matches(a, '(?s)<div\b[^>]*class="(?:[^"]*\s)?rv-body(?:\s[^"]*)?"[^>]*>(.*?)</div>') THEN regexp_extract(a, '(?s)<div\b[^>]*class="(?:[^"]*\s)?rv-body(?:\s[^"]*)?"[^>]*>(.*?)</div>', 1) END, '(?i)<br\s*/?>', chr(10), 'g'), '(?s)<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&') AS content,
       CASE WHEN regexp_full_match(trim(translate(regexp_replace(replace(replace(replace(replace(replace(replace(CASE WHEN regexp_matches(CASE WHEN regexp_matches(a, '(?s)<button\b[^>]*class="(?:[^"]*\s)?rv-help(?:\s[^"]*)?"[^>]*>(.*?)</button>') THEN regexp_extract(a, '(?s)<button\b[^>]*class="(?:[^"]*\s)?rv-help(?:\s[^"]*)?"[^>]*>(.*?)</button>', 1) END, '(?s)<b\b[^>]*>(.*?)</b>') THEN regexp_extract(CASE WHEN regexp_matches(a, '(?s)<button\b[^>]*class="(?:[^"]*\s)?rv-help(?:\s[^"]*)?"[^>]*>(.*?)</button>') THEN regexp_extract(a, '(?s)<button\b[^>]*class="(?:[^"]*\s)?rv-help(?:\s[^"]*)?"[^>]*>(.*?)</button>', 1) END, '(?s)<b\b[^>]*>(.*?)</b>', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'), '(?s)<[^>]*>', '', 'g'), '(),', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(translate(regexp_replace(replace(replace(replace(replace(replace(replace(CASE WHEN regexp_matches(CASE WHEN regexp_matches(a, '(?s)<button\b[^>]*class="(?:[^"]*\s)?rv-help(?:\s[^"]*)?"[^>]*>(.*?)</button>') THEN regexp_extract(a, '(?s)<button\b[^>]*class="(?:[^"]*\s)?rv-help(?:\s[^"]*)?"[^>]*>(.*?)</button>', 1) END, '(?s)<b\b[^>]*>(.*?)</b>') THEN regexp_extract(CASE WHEN regexp_matches(a, '(?s)<button\b[^>]*class="(?:[^"]*\s)?rv-help(?:\s[^"]*)?"[^>]*>(.*?)</button>') THEN regexp_extract(a, '(?s)<button\b[^>]*class="(?:[^"]*\s)?rv-help(?:\s[^"]*)?"[^>]*>(.*?)</button>', 1) END, '(?s)<b\b[^>]*>(.*?)</b>', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'), '(?s)<[^>]*>', '', 'g'), '(),', '')) AS INTEGER) END AS helpful_count,
       regexp_matches(a, '<img\b[^>]*class="(?:[^"]*\s)?rv-photo(?:\s[^"]*)?"') AS has_image
FROM arts
)
UNION ALL SELECT 'skipped_pages', count(*) FROM shop_pages WHERE NOT (status = 200 AND coalesce(html <> '', false))
