-- One row per message and member of the JSON object that its payload begins with. `counts` is false
-- for a key that is repeated later. A message without members has one row with a null name.
WITH texts AS (
    SELECT topic, "partition", "offset", string_split(decode(value, 'replace'), '}') AS pieces
    FROM topic_messages
), objects AS (
    SELECT topic, "partition", "offset",
           list_filter(
               list_transform(range(1, len(pieces)), lambda n: array_to_string(pieces[:n], '}') || '}'),
               lambda start: regexp_matches(start, '^[ \t\r\n]*\{') AND json_valid(start)
           )[1] AS object
    FROM texts
), members AS (
    SELECT topic, "partition", "offset", object IS NOT NULL AS is_object, member.key AS name, member.id AS place,
           member.id = max(member.id) OVER (PARTITION BY topic, "partition", "offset", member.key) AS counts,
           CASE WHEN regexp_full_match(member.value::VARCHAR, '-?[0-9]+') THEN 'integer'
                WHEN member.type = 'DOUBLE' THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string'
                ELSE lower(member.type) END AS json_type,
           member.value ->> '$' AS text
    FROM objects LEFT JOIN json_each(object) AS member ON true
)
SELECT *,
       CASE WHEN json_type IN ('integer', 'number') OR text IN ('NaN', 'Infinity', '-Infinity')
            THEN try_cast(text AS DOUBLE) END AS as_price,
       CASE WHEN json_type = 'integer' THEN try_cast(text AS INTEGER) END AS as_quantity,
       CASE WHEN json_type = 'integer' THEN try(make_timestamp(text::BIGINT * 1000000)) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
            THEN try_cast(text AS TIMESTAMP) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(text AS TIMESTAMPTZ) END AS as_time
FROM members
