WITH kept AS (SELECT * EXCLUDE (created_at) FROM quality_rules)
SELECT 'replace' AS mode, 'new' AS origin, * FROM rules_load
UNION ALL
SELECT 'replace', 'stored', * FROM kept
ANTI JOIN rules_load ON kept.table_name IS NOT DISTINCT FROM rules_load.table_name
UNION ALL
SELECT 'seed', 'stored', * FROM kept
UNION ALL
SELECT 'seed', 'new', * FROM rules_load
ANTI JOIN kept ON kept.table_name IS NOT DISTINCT FROM rules_load.table_name
