-- Uses: fetched_records
WITH objects AS (
    SELECT recurso, solicitado_en, record, count(*) OVER (PARTITION BY recurso) AS n_all
    FROM fetched_records
    WHERE json_type(record) = 'OBJECT'
), members AS (
    SELECT *, CASE lower(json_type(record, member_name))
        WHEN 'varchar' THEN 'string'
        WHEN 'bigint' THEN 'number' WHEN 'ubigint' THEN 'number' WHEN 'double' THEN 'number'
        ELSE lower(json_type(record, member_name))
    END AS kind
    FROM (SELECT *, unnest(json_keys(record)) AS member_name FROM objects)
)
SELECT
    recurso, member_name, kind,
    count(*) AS n_records,
    CAST(n_all - sum(count(*)) OVER (PARTITION BY recurso, member_name) AS BIGINT) AS n_absent,
    min(solicitado_en) AS first_seen,
    max(solicitado_en) AS last_seen
FROM members
GROUP BY recurso, member_name, kind, n_all
