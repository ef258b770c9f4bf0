-- uses: access_log_parse
SELECT CASE WHEN r.login <> '"-"' THEN r.ip END AS ip, nullif(r.login, '"-"') AS login,
       CASE WHEN r.login <> '"-"' THEN r.request END AS request,
       count(*) AS n_requests, CAST(coalesce(sum(r.bytes), 0) AS BIGINT) AS bytes
FROM (SELECT DISTINCT id_acesso FROM acesso_log) LEFT JOIN access_log_parse r USING (id_acesso)
GROUP BY ALL
