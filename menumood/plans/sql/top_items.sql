WITH items AS (
    SELECT menu_item_name, coalesce(sum(quantity_sold), 0)::BIGINT AS units
    FROM {{sales}} WHERE menu_item_name IS NOT NULL GROUP BY ALL
)
SELECT menu_item_name, row_number() OVER (ORDER BY units DESC, menu_item_name)::INT AS rank,
    units AS quantity_sold
FROM items QUALIFY rank <= 10
