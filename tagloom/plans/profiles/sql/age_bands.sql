-- The six age bands, numbered from the youngest.
SELECT *
FROM (VALUES (1, '18_24', 18, 24), (2, '25_29', 25, 29), (3, '30_34', 30, 34),
             (4, '35_39', 35, 39), (5, '40_49', 40, 49), (6, '50', 50, 2147483647))
     bands(place, band, from_age, to_age)
