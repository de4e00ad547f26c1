UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {{enriched}})
ON COLUMNS(*) INTO NAME column_name VALUE null_count
