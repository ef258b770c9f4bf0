SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_documents
FROM (SELECT doc_id, unnest(string_split(translate(text, chr(10) || chr(13), '  '), ' ')) AS word FROM documents)
WHERE word <> ''
GROUP BY word
