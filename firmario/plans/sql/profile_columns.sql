WITH records AS (
    SELECT 'empresas' AS table_name, to_json(t) AS record
    FROM empresas t
    UNION ALL
    SELECT 'estabelecimentos' AS table_name, to_json(t) AS record
    FROM estabelecimentos t
    UNION ALL
    SELECT 'socios' AS table_name, to_json(t) AS record
    FROM (SELECT * EXCLUDE (source_file, source_row) FROM socios) t
    UNION ALL
    SELECT 'simples' AS table_name, to_json(t) AS record
    FROM simples t
), cells AS (
    SELECT * EXCLUDE (record), unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS column_value,
           generate_subscripts(json_keys(record), 1)::INT AS ordinal
    FROM records
)
SELECT table_name, column_name, ordinal, 'string' AS data_type, count(*) - count(column_value) AS n_nulls,
       count(DISTINCT column_value) AS n_distinct, max(length(column_value))::INT AS max_length
FROM cells
GROUP BY ALL
