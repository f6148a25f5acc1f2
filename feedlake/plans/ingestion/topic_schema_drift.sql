-- The top-level fields of the object messages of each topic, by JSON type.
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS n_objects
    FROM (SELECT *, CASE WHEN json_valid(message) THEN CAST(message AS JSON) END AS doc
        FROM topic_messages)
    WHERE json_type(doc) = 'OBJECT'
), members AS (
    SELECT topic, appended_at, n_objects, m.key AS field,
           CASE m.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
                WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE lower(m.type) END
               AS json_type
    FROM objects, json_each(objects.doc) m
    QUALIFY row_number() OVER (PARTITION BY seq, m.key ORDER BY m.id DESC) = 1
)
SELECT topic, field, json_type, count(*) AS n_messages, count(*) / max(n_objects) AS share,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM members
GROUP BY ALL
