-- Every comment image with the name of its rating.
-- uses: row_images
SELECT seq, id, user_id, sku_id, fields ->> 'appraise' AS appraise,
       fields ->> 'comment_txt' AS comment_txt, coalesce(dic_name, 'N/A') AS dic_name
FROM row_images LEFT JOIN dim_base_dic ON row_key = md5(fields ->> 'appraise')
WHERE table_name = 'comment_info'
