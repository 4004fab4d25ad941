WITH objects AS (
    SELECT line_id, line, if(json_type(try_cast(line AS JSON)) = 'OBJECT', try_cast(line AS JSON), NULL) AS doc
    FROM company_lines
), docs AS (
    SELECT doc ->> '_id' AS _id, doc ->> 'razao_social' AS razao_social, doc, line
    FROM objects
    WHERE (doc ->> '_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY line_id) = 1
)
SELECT count(*) AS n_documents, coalesce(sum(strlen(line)), 0)::BIGINT AS total_bytes,
       avg(strlen(line)) AS mean_bytes, max(strlen(line)) AS max_bytes,
       coalesce(sum(len(doc -> '$.estabelecimentos[*]')), 0)::BIGINT AS n_estabelecimentos,
       coalesce(sum(len(doc -> '$.socios[*]')), 0)::BIGINT AS n_socios
FROM docs
