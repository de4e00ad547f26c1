SELECT restaurant_type, day_of_week, amount::DOUBLE AS sales FROM {{weekday_types}}
