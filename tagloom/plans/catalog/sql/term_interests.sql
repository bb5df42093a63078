-- The top category and the interest behind each category name.
-- uses: category_tree
SELECT b3name AS term, b1name AS b1_category,
       (SELECT search_category FROM category_compare_dic
        WHERE category_name = b1name ORDER BY id LIMIT 1) AS search_category
FROM category_tree
WHERE b3name <> ''
QUALIFY row_number() OVER (PARTITION BY b3name ORDER BY id DESC) = 1
