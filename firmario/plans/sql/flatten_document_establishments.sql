WITH objects AS (
    SELECT line_id, line, if(json_type(try_cast(line AS JSON)) = 'OBJECT', try_cast(line AS JSON), NULL) AS doc
    FROM company_lines
), docs AS (
    SELECT doc ->> '_id' AS _id, doc ->> 'razao_social' AS razao_social, doc, line
    FROM objects
    WHERE (doc ->> '_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY line_id) = 1
), elements AS (
    SELECT _id, generate_subscripts(units, 1) AS place, unnest(units) AS unit
    FROM (SELECT _id, doc -> '$.estabelecimentos[*]' AS units FROM docs)
)
SELECT _id, coalesce(place, 0)::INT AS element_no, razao_social, unit ->> 'cnpj' AS cnpj,
       (unit ->> 'matriz')::BOOLEAN AS matriz, unit ->> '$.situacao_cadastral.codigo' AS situacao,
       unit ->> '$.endereco.uf' AS uf, unit ->> '$.endereco.municipio.nome' AS municipio_nome,
       unit ->> '$.contato.email' AS email, unit ->> '$.cnae_principal.codigo' AS cnae
FROM docs LEFT JOIN elements USING (_id)
