SELECT id_produto, unnest(terms) AS term, generate_subscripts(terms, 1) AS place
FROM (SELECT id_produto, regexp_extract_all(lower(ds_produto), '[^[:space:]]+') AS terms FROM produto)
