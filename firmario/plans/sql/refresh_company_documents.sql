WITH newest AS (
    SELECT * FROM estabelecimentos_monthly
    WHERE cnpj_basico || cnpj_ordem || cnpj_dv IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv ORDER BY snapshot DESC, delivery_id DESC
    ) = 1
), old_set AS (
    SELECT DISTINCT cnpj_basico, cnpj_ordem, cnpj_dv, nome_fantasia, situacao_cadastral, uf
    FROM estabelecimentos
    WHERE cnpj_basico || cnpj_ordem || cnpj_dv IS NOT NULL
), new_set AS (
    SELECT * FROM old_set ANTI JOIN newest USING (cnpj_basico, cnpj_ordem, cnpj_dv)
    UNION ALL
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, nome_fantasia, situacao_cadastral, uf FROM newest
), changed AS (
    (FROM old_set EXCEPT FROM new_set) UNION (FROM new_set EXCEPT FROM old_set)
)
SELECT cnpj_basico AS _id, (SELECT count(*) FROM old_set WHERE cnpj_basico = n.cnpj_basico)::INT AS n_before,
       list(
           struct_pack(cnpj_ordem, cnpj_dv, nome_fantasia, situacao_cadastral, uf)
           ORDER BY cnpj_ordem, cnpj_dv, nome_fantasia NULLS FIRST, situacao_cadastral NULLS FIRST, uf NULLS FIRST
       ) AS estabelecimentos
FROM new_set n
WHERE cnpj_basico IN (SELECT cnpj_basico FROM changed INTERSECT SELECT cnpj_basico FROM empresas)
GROUP BY cnpj_basico
