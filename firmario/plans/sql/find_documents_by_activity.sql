WITH objects AS (
    SELECT line_id, line, if(json_type(try_cast(line AS JSON)) = 'OBJECT', try_cast(line AS JSON), NULL) AS doc
    FROM company_lines
), docs AS (
    SELECT doc ->> '_id' AS _id, doc ->> 'razao_social' AS razao_social, doc, line
    FROM objects
    WHERE (doc ->> '_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY line_id) = 1
)
SELECT _id, razao_social, len([code FOR code IN codes IF code = '6201501'])::INT AS n_matching,
       json_array_length(doc, '$.estabelecimentos')::INT AS n_estabelecimentos
FROM (SELECT *, doc ->> '$.estabelecimentos[*].cnae_principal.codigo' AS codes FROM docs)
WHERE n_matching > 0
