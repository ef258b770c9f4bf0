SELECT DISTINCT id_cliente FROM cliente WHERE flag_ouro = '1' AND id_cliente IS NOT NULL
