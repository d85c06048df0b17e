WITH RECURSIVE targets AS (
    SELECT target_table AS node, status, sources FROM etl_runs
    QUALIFY row_number() OVER (PARTITION BY target_table ORDER BY etl_runs_key DESC) = 1
),
links AS (
    FROM (SELECT node, unnest(string_split(sources, ', ')) AS upstream FROM targets)
    WHERE upstream IN (SELECT node FROM targets)
),
paths AS (
    FROM links
    UNION
    SELECT paths.node, links.upstream FROM paths JOIN links ON links.node = paths.upstream
),
mutual AS (
    FROM paths INTERSECT SELECT upstream, node FROM paths
),
members AS (
    SELECT node, status, coalesce(min(upstream), node) AS run_group, count(*) AS group_size,
        count(upstream) > 0 AS on_cycle
    FROM targets LEFT JOIN mutual USING (node) GROUP BY node, status
),
waves AS (
    SELECT run_group, 1 AS wave FROM members
    UNION
    SELECT fed.run_group, wave + 1
    FROM waves JOIN members feeding USING (run_group)
    JOIN links ON links.upstream = feeding.node JOIN members fed ON fed.node = links.node
    WHERE fed.run_group <> feeding.run_group
)
SELECT node AS target_table, status AS last_status, run_group, group_size, on_cycle,
    (SELECT max(wave) FROM waves WHERE waves.run_group = members.run_group) AS wave,
    (
        SELECT min(upstream) FROM paths JOIN targets ON targets.node = upstream
        WHERE paths.node = members.node AND upstream <> members.node
            AND targets.status <> 'Complete'
    ) AS blocked_by
FROM members
