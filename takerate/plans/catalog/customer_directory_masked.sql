SELECT id_cliente, array_to_string([left(word, 1) FOR word IN string_split(name, ' ')], '') AS initials,
       CAST(length(name) AS INTEGER) AS name_length, sha256(name) AS name_digest, is_gold
FROM (
    SELECT id_cliente, min(tidy) FILTER (tidy NOT IN ('', 'nan')) AS name,
           coalesce(bool_or(flag_ouro = '1'), false) AS is_gold
    FROM (SELECT *, trim(regexp_replace(lower(nm_cliente), '[[:space:]]+', ' ', 'g'), ' ') AS tidy FROM cliente)
    WHERE id_cliente IS NOT NULL
    GROUP BY id_cliente
)
