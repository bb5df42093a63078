-- The scored lines as they are published.
-- uses: scored_lines
SELECT model, order_seq, detail_seq, sku_seq, brand_seq, id, user_id, total_amount,
       original_total_amount, create_time,
       strftime(epoch_ms(create_time), '%Y-%m-%d %H:%M:%S') AS create_date, price_range,
       time_period, ts_ms, order_detail_id, sku_id, sku_name, tm_id, category3_id, tm_name, b1_name,
       by_time[1] / 1000 AS pay_time_18_24, by_time[2] / 1000 AS pay_time_25_29,
       by_time[3] / 1000 AS pay_time_30_34, by_time[4] / 1000 AS pay_time_35_39,
       by_time[5] / 1000 AS pay_time_40_49, by_time[6] / 1000 AS pay_time_50,
       by_price[1] / 1000 AS amount_18_24, by_price[2] / 1000 AS amount_25_29,
       by_price[3] / 1000 AS amount_30_34, by_price[4] / 1000 AS amount_35_39,
       by_price[5] / 1000 AS amount_40_49, by_price[6] / 1000 AS amount_50,
       by_brand[1] / 1000 AS tname_18_24, by_brand[2] / 1000 AS tname_25_29,
       by_brand[3] / 1000 AS tname_30_34, by_brand[4] / 1000 AS tname_35_39,
       by_brand[5] / 1000 AS tname_40_49, by_brand[6] / 1000 AS tname_50,
       by_category[1] / 1000 AS b1name_18_24, by_category[2] / 1000 AS b1name_25_29,
       by_category[3] / 1000 AS b1name_30_34, by_category[4] / 1000 AS b1name_35_39,
       by_category[5] / 1000 AS b1name_40_49, by_category[6] / 1000 AS b1name_50
FROM scored_lines
