-- The top-level members of the payloads that are one strict JSON object. With the strings taken
-- out, no trailing comma and no word such as NaN may remain, both of which DuckDB would accept.
WITH objects AS (
    SELECT *, regexp_replace(payload, '"([^"\\]|\\.)*"|true|false|null', '0', 'g') AS skeleton
    FROM topic_messages
    WHERE try(json_type(payload)) = 'OBJECT'
        AND NOT regexp_matches(skeleton, ',\s*[\]}]|[NnIi]')
)
SELECT DISTINCT ON (topic, partition_id, msg_offset, member.key) topic, partition_id, msg_offset,
    sent_at, member.key AS field_name, member.value ->> '$' AS token,
    CASE WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type
FROM objects
LEFT JOIN json_each(if(json_valid(payload), payload, '{}')) AS member ON true
ORDER BY member.id DESC
