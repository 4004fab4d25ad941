WITH records AS (
    SELECT 'empresas' AS table_name, row_number() OVER (ORDER BY t)::INT AS record_no, to_json(t) AS record
    FROM (FROM empresas ORDER BY ALL LIMIT 3) t
    UNION ALL
    SELECT 'estabelecimentos' AS table_name, row_number() OVER (ORDER BY t)::INT AS record_no, to_json(t) AS record
    FROM (FROM estabelecimentos ORDER BY ALL LIMIT 3) t
    UNION ALL
    SELECT 'socios' AS table_name, row_number() OVER (ORDER BY t)::INT AS record_no, to_json(t) AS record
    FROM (FROM (SELECT * EXCLUDE (source_file, source_row) FROM socios) ORDER BY ALL LIMIT 3) t
    UNION ALL
    SELECT 'simples' AS table_name, row_number() OVER (ORDER BY t)::INT AS record_no, to_json(t) AS record
    FROM (FROM simples ORDER BY ALL LIMIT 3) t
), cells AS (
    SELECT * EXCLUDE (record), unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS column_value,
           generate_subscripts(json_keys(record), 1)::INT AS ordinal
    FROM records
)
SELECT table_name, record_no, column_name, column_value FROM cells
