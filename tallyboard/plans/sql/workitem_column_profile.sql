WITH items AS (
    SELECT * REPLACE (list_sort(map_entries(customfields)) AS customfields) FROM workitem
),
counted AS (
    SELECT {
        'row_count': count(*),
        'null_count': count(*) - count(COLUMNS(*)),
        'empty_count': count(if(
            COLUMNS(*)::VARCHAR = if(typeof(COLUMNS(*)) = 'VARCHAR', '', '[]'), 1, NULL
        )),
        'distinct_count': count(DISTINCT COLUMNS(*))
    }
    FROM items
)
SELECT column_name, unnest(counts)
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME column_name VALUE counts)
