WITH totals AS (
    SELECT parts[1] AS top_dir, count(*) AS found, count(*) FILTER (NOT f.included) AS excluded,
        count(*) FILTER (f.included) AS included, sum(if(f.included, size_bytes, 0))::BIGINT AS included_bytes
    FROM found_files f
    WHERE tree = 'old'
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY included DESC, top_dir) AS dir_rank FROM totals
