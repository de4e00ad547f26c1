PIVOT (SELECT restaurant_type, lower(day_of_week) AS name, amount FROM {{weekday_types}})
ON name IN ('monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday')
USING max(amount::DOUBLE) GROUP BY restaurant_type
