-- Each sku's ten most frequent partners, from all pairs within each order.
-- uses: order_lines
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS baskets
    FROM (SELECT DISTINCT order_id, sku_id FROM order_lines WHERE sku_id <> '')
)
SELECT a.sku_id, b.sku_id AS partner_id,
       row_number() OVER (PARTITION BY a.sku_id ORDER BY count(*) DESC, b.sku_id)::INTEGER
           AS partner_rank,
       count(*) AS pair_count, count(*) / a.baskets AS confidence,
       count(*) / a.baskets * (SELECT count(DISTINCT order_id) FROM items) / b.baskets AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
GROUP BY a.sku_id, b.sku_id, a.baskets, b.baskets
QUALIFY partner_rank <= 10
