WITH items AS (
    SELECT restaurant_id, menu_item_name, coalesce(sum(quantity_sold), 0)::BIGINT AS units
    FROM {{sales}} WHERE restaurant_id IS NOT NULL AND menu_item_name IS NOT NULL GROUP BY ALL
)
SELECT restaurant_id, menu_item_name,
    row_number() OVER (PARTITION BY restaurant_id ORDER BY units DESC, menu_item_name)::INT AS rank,
    units AS quantity_sold
FROM items QUALIFY rank <= 10
