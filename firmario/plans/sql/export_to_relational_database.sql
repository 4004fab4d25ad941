SELECT cnpj_basico[:8] AS cnpj_basico, opcao_pelo_simples[:1] AS opcao_simples,
       data_opcao_simples[:8] AS data_opcao_simples, data_exclusao_simples[:8] AS data_exclusao_simples,
       opcao_pelo_mei[:1] AS opcao_mei, data_opcao_mei[:8] AS data_opcao_mei,
       data_exclusao_mei[:8] AS data_exclusao_mei
FROM simples
WHERE (length(rtrim(cnpj_basico, ' ')) > 8 OR length(rtrim(opcao_pelo_simples, ' ')) > 1
       OR length(rtrim(data_opcao_simples, ' ')) > 8 OR length(rtrim(data_exclusao_simples, ' ')) > 8
       OR length(rtrim(opcao_pelo_mei, ' ')) > 1 OR length(rtrim(data_opcao_mei, ' ')) > 8
       OR length(rtrim(data_exclusao_mei, ' ')) > 8) IS NOT TRUE
