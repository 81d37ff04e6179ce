-- Review count per product and star from stored review pages.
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
