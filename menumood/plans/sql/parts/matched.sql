-- Enriched rows, once for each saved selection that they pass.
SELECT f.filter_id, e.*
FROM {{enriched}} AS e JOIN dashboard_filters AS f
    ON (f.start_date IS NULL OR f.end_date IS NULL OR e.date BETWEEN f.start_date AND f.end_date)
    AND (f.restaurant_id IS NULL OR f.restaurant_id = e.restaurant_id)
    AND (f.restaurant_type IS NULL OR f.restaurant_type = e.restaurant_type)
    AND (f.meal_type IS NULL OR f.meal_type = e.meal_type)
    AND (f.has_promotion IS NULL OR f.has_promotion = e.has_promotion)
