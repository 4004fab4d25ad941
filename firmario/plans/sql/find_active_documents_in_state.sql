WITH objects AS (
    SELECT line_id, line, if(json_type(try_cast(line AS JSON)) = 'OBJECT', try_cast(line AS JSON), NULL) AS doc
    FROM company_lines
), docs AS (
    SELECT doc ->> '_id' AS _id, doc ->> 'razao_social' AS razao_social, doc, line
    FROM objects
    WHERE (doc ->> '_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY line_id) = 1
)
SELECT _id, razao_social, count(*) FILTER (in_state AND is_active) > 0 AS same_establishment
FROM (
    SELECT _id, razao_social, (unit ->> '$.endereco.uf') = 'SP' AS in_state,
           (unit ->> '$.situacao_cadastral.codigo') = '02' AS is_active
    FROM (SELECT _id, razao_social, unnest(doc -> '$.estabelecimentos[*]') AS unit FROM docs)
)
GROUP BY ALL
HAVING bool_or(in_state) AND bool_or(is_active)
