-- One listing page URL per page of every category, from first listing pages.
WITH counted AS (
    SELECT * FROM shop_pages WHERE status = 200 AND html IS NOT NULL AND html <> ''
), listing AS (
    SELECT *, regexp_extract(url, '^(.*/np/categories/[^/?]+)\?page=([0-9]+)$', 1) AS category_url,
           TRY_CAST(regexp_extract(url, '^(.*/np/categories/[^/?]+)\?page=([0-9]+)$', 2) AS INTEGER) AS page_no
    FROM counted WHERE regexp_matches(url, '^(.*/np/categories/[^/?]+)\?page=([0-9]+)$')
), firsts AS (
    SELECT category_url, greatest(coalesce(TRY_CAST(CASE WHEN regexp_matches(html, '(?s)<div\b[^>]*class="(?:[^"]*\s)?pager(?:\s[^"]*)?"[^>]*\bdata-last="([^"]*)"') THEN regexp_extract(html, '(?s)<div\b[^>]*class="(?:[^"]*\s)?pager(?:\s[^"]*)?"[^>]*\bdata-last="([^"]*)"', 1) END AS INTEGER), 1), 1) AS t
    FROM listing WHERE page_no = 1
)
SELECT DISTINCT category_url, CAST(p AS INTEGER) AS page_no, category_url || '?page=' || CAST(p AS VARCHAR) AS page_url
FROM (SELECT category_url, unnest(range(1, t + 1)) AS p FROM firsts)
