WITH files AS (
    SELECT 'sales' AS source, *,
        ['date', 'restaurant_type', 'actual_selling_price', 'quantity_sold'] AS required
    FROM sales_csv_files
    UNION ALL SELECT 'posts', *, ['date', 'post_text'] FROM post_csv_files
), headers AS (
    SELECT source, file_name, unnest(required) AS missing_column,
        regexp_extract_all(regexp_extract(ltrim(content, chr(65279)), '[^\r\n]+'),
            '"(?:[^"]|"")*"|[^,]+') AS names
    FROM files
)
SELECT source, file_name, missing_column FROM headers
WHERE NOT list_has_any(names, [missing_column, '"' || missing_column || '"'])
