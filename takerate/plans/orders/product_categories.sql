SELECT id_produto, id_subcategoria, id_categoria
FROM produto JOIN subcategoria USING (id_subcategoria)
WHERE id_categoria IS NOT NULL
