WITH RECURSIVE edges AS (
    SELECT DISTINCT source_table, target_table
    FROM audit_runs
    WHERE status = 'SUCCESS' AND source_table <> target_table
), paths(upstream_table, downstream_table, distance) USING KEY (upstream_table, downstream_table) AS (
    SELECT source_table, target_table, 1 FROM edges
    UNION ALL
    SELECT DISTINCT paths.upstream_table, target_table, paths.distance + 1
    FROM paths
    JOIN edges ON source_table = paths.downstream_table
    ANTI JOIN recurring.paths AS known
        ON known.upstream_table = paths.upstream_table AND known.downstream_table = target_table
    WHERE target_table <> paths.upstream_table
)
SELECT paths.*, back.distance IS NOT NULL AS in_cycle
FROM paths
LEFT JOIN paths AS back
    ON back.upstream_table = paths.downstream_table AND back.downstream_table = paths.upstream_table
