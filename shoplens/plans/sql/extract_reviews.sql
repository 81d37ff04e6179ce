-- One row per review of stored review pages, in page order.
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
