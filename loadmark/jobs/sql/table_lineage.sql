WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM (
        SELECT target_table, unnest(string_split(sources, ', ')) AS upstream
        FROM ({{parts/last_complete_runs}})
    )
    WHERE upstream <> ''
),
paths(target_table, upstream, hops) USING KEY (target_table, upstream) AS (
    SELECT *, 1 FROM links
    UNION ALL
    SELECT DISTINCT paths.target_table, links.upstream, paths.hops + 1
    FROM paths JOIN links ON links.target_table = paths.upstream
    ANTI JOIN recurring.paths known
        ON known.target_table = paths.target_table AND known.upstream = links.upstream
)
SELECT *, upstream NOT IN (SELECT target_table FROM links) AS is_origin FROM paths
