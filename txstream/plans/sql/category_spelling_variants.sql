SELECT normalized, list_sort(list(spelling)) AS spellings, sum(messages)::BIGINT AS messages FROM (
    SELECT product_category AS spelling, lower(regexp_replace(product_category, '^\s+|\s+$', '', 'g')) AS normalized,
           count(*) AS messages
    FROM accepted GROUP BY product_category
) GROUP BY normalized HAVING count(*) >= 2
