-- Shares of Hangul syllables, Latin letters and other characters per review text (the default scorer).
SELECT product_id, position,
       [h / n, l / n, (len - h - l) / n] AS scores
FROM (
    SELECT product_id, position, length(content) AS len, greatest(length(content), 1)::DOUBLE AS n,
           length(regexp_replace(content, '[^가-힣]', '', 'g'))::DOUBLE AS h,
           length(regexp_replace(content, '[^A-Za-z]', '', 'g'))::DOUBLE AS l
    FROM reviews WHERE content IS NOT NULL)
