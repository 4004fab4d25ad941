WITH objects AS (
    SELECT line_id, line, if(json_type(try_cast(line AS JSON)) = 'OBJECT', try_cast(line AS JSON), NULL) AS doc
    FROM company_lines
), docs AS (
    SELECT doc ->> '_id' AS _id, doc ->> 'razao_social' AS razao_social, doc, line
    FROM objects
    WHERE (doc ->> '_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY line_id) = 1
), matched AS (
    SELECT _id, razao_social, [name FOR name IN (doc ->> '$.socios[*].nome') IF contains(name, 'SILVA')] AS names
    FROM docs
)
SELECT _id, razao_social, len(names)::INT AS n_matching, names[1] AS first_partner FROM matched WHERE len(names) > 0
