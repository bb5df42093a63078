-- Every order detail image with cells of its sku, product and brand.
-- uses: row_images, dim_sync_job
WITH stored AS (
    SELECT sink_table, row_key, map_from_entries(list((column_name, cell))) AS cells
    FROM dim_sync_job
    GROUP BY ALL
)
SELECT seq, id AS detail_id, sku_id, sku.cells['sku_name'] AS sku_name,
       sku.cells['spu_id'] AS spu_id, sku.cells['tm_id'] AS tm_id,
       spu.cells['spu_name'] AS spu_name, brand.cells['tm_name'] AS tm_name
FROM row_images
LEFT JOIN stored sku ON sku.sink_table = 'dim_sku_info' AND sku.row_key = sku_id
LEFT JOIN stored spu ON spu.sink_table = 'dim_spu_info' AND spu.row_key = sku.cells['spu_id']
LEFT JOIN stored brand
       ON brand.sink_table = 'dim_base_trademark' AND brand.row_key = sku.cells['tm_id']
WHERE table_name = 'order_detail'
