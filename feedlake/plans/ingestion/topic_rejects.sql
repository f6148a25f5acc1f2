-- The invalid messages of the feeds' topics, each with the first fault that it has.
WITH required (topic, names) AS (
    VALUES ('arxiv_raw', ['id', 'title', 'abstract', 'authors', 'category']),
           ('github_events', ['event_id', 'event_type', 'repository', 'user', 'payload']),
           ('news_feed', ['article_id', 'title', 'content', 'source', 'author', 'category', 'url']),
           ('dns_data', ['query_id'])
), parsed AS (
    SELECT *, CASE WHEN json_valid(message) THEN CAST(message AS JSON) END AS doc,
           doc ->> '$.timestamp' AS stamp
    FROM topic_messages JOIN required USING (topic)
), judged AS (
    SELECT seq, topic,
           CASE WHEN doc IS NULL THEN 'bad_json'
                WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
                WHEN NOT list_has_all(json_keys(doc),
                                      names || ['timestamp', 'year', 'month', 'day'])
                    THEN 'missing_key'
                WHEN (doc ->> names[1]) IS NULL THEN 'null_id'
                WHEN regexp_full_match(stamp, '\d{4}(-\d\d?){2}T\d\d?(:\d\d?){2}(\.\d+)?Z?')
                    AND try_strptime(regexp_extract(stamp, '[^.Z]+'), '%Y-%m-%dT%H:%M:%S') NOTNULL
                    THEN NULL
                ELSE 'bad_time' END AS reason,
           message AS raw
    FROM parsed
)
SELECT * FROM judged WHERE reason IS NOT NULL
