SELECT date, sales, quantity_sold, sentiment FROM {{daily}}
