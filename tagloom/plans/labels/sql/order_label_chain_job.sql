-- The purchase labels of the chained model.
-- uses: row_images, scorecard
WITH lines AS (
    SELECT o.id, o.user_id, o.fields ->> 'order_status' AS order_status,
           o.fields ->> 'payment_way' AS payment_way, o.total_amount, o.ts_ms,
           d.id AS order_detail_id, d.sku_id, d.split_total_amount, b.id AS tm_id,
           b.fields ->> 'tm_name' AS tm_name, c3.id AS category3_id, c2.id AS category2_id,
           c1.id AS category1_id, c1.fields ->> 'name' AS category1_name
    FROM row_images o
    JOIN row_images d
      ON d.table_name = 'order_detail' AND d.order_id = o.id AND abs(d.ts_ms - o.ts_ms) <= 300000
    JOIN row_images s
      ON s.table_name = 'sku_info' AND s.id = d.sku_id
     AND abs(s.ts_ms - greatest(o.ts_ms, d.ts_ms)) <= 300000
    JOIN row_images b
      ON b.table_name = 'base_trademark' AND b.id = (s.fields ->> 'tm_id')
     AND b.ts_ms - greatest(o.ts_ms, d.ts_ms, s.ts_ms) BETWEEN -300000 AND 432000000
    JOIN row_images c3
      ON c3.table_name = 'base_category3' AND c3.id = (s.fields ->> 'category3_id')
     AND c3.ts_ms - greatest(o.ts_ms, d.ts_ms, s.ts_ms, b.ts_ms) BETWEEN -300000 AND 432000000
    JOIN row_images c2
      ON c2.table_name = 'base_category2' AND c2.id = (c3.fields ->> 'category2_id')
     AND c2.ts_ms - greatest(o.ts_ms, d.ts_ms, s.ts_ms, b.ts_ms, c3.ts_ms)
         BETWEEN -300000 AND 432000000
    JOIN row_images c1
      ON c1.table_name = 'base_category1' AND c1.id = (c2.fields ->> 'category1_id')
     AND c1.ts_ms - greatest(o.ts_ms, d.ts_ms, s.ts_ms, b.ts_ms, c3.ts_ms, c2.ts_ms)
         BETWEEN -300000 AND 432000000
    WHERE o.table_name = 'order_info'
), scored AS (
    SELECT lines.*,
           coalesce(card['price/' || CASE WHEN split_total_amount < 0 THEN '高价商品'
                                          WHEN split_total_amount > 4000 THEN '高价商品'
                                          WHEN split_total_amount > 1000 THEN '中价商品'
                                          ELSE '低价商品' END], card['price/*']) AS price,
           coalesce(card['alt_brand/' || nullif(tm_name, '')], card['alt_brand/*']) AS brand,
           coalesce(card['alt_category/家庭与育儿'], card['alt_category/*']) AS category
    FROM lines, scorecard
)
SELECT * EXCLUDE (price, brand, category),
       price[1] / 1000 AS price_18_24, price[2] / 1000 AS price_25_29,
       price[3] / 1000 AS price_30_34, price[4] / 1000 AS price_35_39,
       price[5] / 1000 AS price_40_49, price[6] / 1000 AS price_50,
       brand[1] / 1000 AS brand_18_24, brand[2] / 1000 AS brand_25_29,
       brand[3] / 1000 AS brand_30_34, brand[4] / 1000 AS brand_35_39,
       brand[5] / 1000 AS brand_40_49, brand[6] / 1000 AS brand_50,
       category[1] / 1000 AS category_18_24, category[2] / 1000 AS category_25_29,
       category[3] / 1000 AS category_30_34, category[4] / 1000 AS category_35_39,
       category[5] / 1000 AS category_40_49, category[6] / 1000 AS category_50
FROM scored
