WITH objects AS (
    SELECT line_id, line, if(json_type(try_cast(line AS JSON)) = 'OBJECT', try_cast(line AS JSON), NULL) AS doc
    FROM company_lines
), docs AS (
    SELECT doc ->> '_id' AS _id, doc ->> 'razao_social' AS razao_social, doc, line
    FROM objects
    WHERE (doc ->> '_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY line_id) = 1
)
SELECT _id, razao_social, try_cast(doc ->> 'capital_social' AS DECIMAL(20, 2)) AS capital_social,
       (doc ->> '$.simples.optante_mei')::BOOLEAN AS optante_mei
FROM docs
WHERE (doc ->> '$.simples.optante_simples') = 'true'
