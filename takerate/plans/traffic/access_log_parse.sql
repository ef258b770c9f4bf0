WITH matched AS (
    SELECT *, regexp_extract(
        ds_linha,
        '^([0-9.]+) [^ ]+ ([^ ]+) '
        || '\[(\d\d/[A-Z][a-z]{2}/(?:19|20)\d\d:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) ([+-])(\d\d)([0-5]\d)\] '
        || '"([^"]+)" (\d{3}) (\d{1,12}|-) "[^"]+" "[^"]+"',
        ['ip', 'login', 'clock', 'sign', 'hours', 'minutes', 'request', 'status', 'bytes']) AS m
    FROM (SELECT DISTINCT * FROM acesso_log)
),
timed AS (
    SELECT *, try_strptime(m.clock, '%d/%b/%Y:%H:%M:%S') AS local_time,
           TRY_CAST(m.sign || m.hours AS INTEGER) * 60 + TRY_CAST(m.sign || m.minutes AS INTEGER) AS zone_minutes
    FROM matched
)
SELECT id_acesso, dt_recebido, id_cliente, cep, m.ip, m.login, local_time - to_minutes(zone_minutes) AS ts, m.request,
       string_split(m.request, ' ')[2] AS path, TRY_CAST(m.status AS INTEGER) AS status,
       coalesce(TRY_CAST(m.bytes AS BIGINT), 0) AS bytes
FROM timed
WHERE local_time IS NOT NULL AND abs(zone_minutes) <= 18 * 60
