WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY msg_offset, msg_partition) AS place,
        place - row_number() OVER (PARTITION BY file_id, file_hash ORDER BY msg_offset, msg_partition) AS island
    FROM metadata_events
    WHERE file_hash IS NOT NULL
), versions AS (
    SELECT file_id, file_hash, min(place) AS first_place, count(*) AS n,
        first(msg_time ORDER BY place) AS valid_from, first(num_ast_nodes ORDER BY place) AS nodes
    FROM islands
    GROUP BY file_id, file_hash, island
)
SELECT file_id, row_number() OVER in_order AS version_no, file_hash, n AS messages, valid_from,
    lead(valid_from) OVER in_order AS valid_to, nodes, nodes::BIGINT - lag(nodes) OVER in_order AS node_growth,
    row_number() OVER (PARTITION BY file_id, file_hash ORDER BY first_place) > 1 AS is_revert
FROM versions
WINDOW in_order AS (PARTITION BY file_id ORDER BY first_place)
