-- The day that the text in column "date" names, or null.
list_filter([
    CASE
        WHEN regexp_full_match(trim(date, ' '),
                '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_strptime(trim(date, ' ')[:10], '%Y-%m-%d')
        WHEN regexp_full_match(trim(date, ' '), '\d{1,2}/\d{1,2}/\d{4}')
            THEN try_strptime(trim(date, ' '), '%m/%d/%Y')
    END::DATE
], lambda d: year(d) BETWEEN 1678 AND 2261)[1]
