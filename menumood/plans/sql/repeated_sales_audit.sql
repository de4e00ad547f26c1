WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY date, restaurant_id, restaurant_type, menu_item_name,
        meal_type, weather_condition, has_promotion, actual_selling_price, quantity_sold) > 1
        AS surplus
    FROM {{sales}} WHERE restaurant_id IS NOT NULL
)
SELECT restaurant_id, count(*) AS records, coalesce(sum(sales), 0)::DOUBLE AS sales,
    count(*) FILTER (surplus) AS surplus_records,
    coalesce(sum(sales) FILTER (surplus), 0)::DOUBLE AS surplus_sales
FROM numbered GROUP BY restaurant_id
