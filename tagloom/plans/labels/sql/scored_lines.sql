-- The lines of the lookup and the streamed model, with their scores in thousandths.
-- uses: distinct_lines, order_pairs, sku_entries, category_tree, time_slots, price_bands, scorecard
WITH lines AS (
    SELECT 'lookup' AS model, line.*, total_amount AS priced, tm_id, category3_id, tm_name, b1_name
    FROM distinct_lines line LEFT JOIN sku_entries entry ON entry.sku_id = line.sku_id
    UNION ALL BY NAME
    SELECT 'streamed' AS model, pair.*, pair.original_total_amount AS priced,
           sku.seq AS sku_seq, brand.seq AS brand_seq, brand.id AS tm_id,
           sku.fields ->> 'category3_id' AS category3_id, brand.fields ->> 'tm_name' AS tm_name,
           tree.b1name AS b1_name
    FROM order_pairs pair
    JOIN row_images sku
      ON sku.table_name = 'sku_info' AND sku.id = pair.sku_id
     AND abs(sku.ts_ms - matched_ms) <= 120000
    JOIN row_images brand
      ON brand.table_name = 'base_trademark' AND brand.id = (sku.fields ->> 'tm_id')
     AND abs(brand.ts_ms - greatest(matched_ms, sku.ts_ms)) <= 120000
    LEFT JOIN category_tree tree ON tree.id = (sku.fields ->> 'category3_id')
)
SELECT *, [coalesce(by_time[i], 0) + coalesce(by_price[i], 0) + coalesce(by_brand[i], 0)
           + coalesce(by_category[i], 0) FOR i IN range(1, 7)] AS points
FROM (
    SELECT lines.*, price_range, time_period,
           CASE WHEN time_period <> ''
                THEN coalesce(card['time/' || time_period], card['time/*']) END AS by_time,
           CASE WHEN price_range <> ''
                THEN coalesce(card['price/' || price_range], card['price/*']) END AS by_price,
           CASE WHEN tm_name <> ''
                THEN coalesce(card['brand/' || tm_name], card['brand/*']) END AS by_brand,
           CASE WHEN b1_name <> ''
                THEN coalesce(card['category/' || b1_name], card['category/*']) END AS by_category
    FROM lines
    LEFT JOIN time_slots ON slot_hour = hour(epoch_ms(create_time))
    LEFT JOIN price_bands ON priced >= from_amount AND priced < to_amount, scorecard)
