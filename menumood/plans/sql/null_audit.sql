SELECT (SELECT count(*) FROM {{enriched}}) AS records, sum(null_count)::BIGINT AS null_cells,
    null_cells = 0 AS passed
FROM {{null_counts}}
