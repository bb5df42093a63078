-- The price band of each range of amounts, which includes its start but not its end.
SELECT *
FROM (VALUES ('低价商品', -1e15, 1000), ('中价商品', 1000, 4000), ('高价商品', 4000, 1e15))
     bands(price_range, from_amount, to_amount)
