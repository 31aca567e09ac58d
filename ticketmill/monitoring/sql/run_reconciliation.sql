WITH expected(stage, rules) AS (
    VALUES
        ('bronze', ['raw_ingestion']),
        ('silver', [
            'remove_junk', 'dedup_rows', 'fix_null_ids', 'fix_encoding', 'fix_category_swaps',
            'normalize_categories', 'normalize_priorities', 'parse_dates', 'clean_costs',
            'clean_sla', 'normalize_submitters', 'clean_status', 'clean_building',
            'validate_temporal', 'compute_derived'
        ]),
        ('gold', ['sla_aggregation', 'vendor_aggregation', 'volume_trend_aggregation'])
),
due AS (
    SELECT * EXCLUDE (rules), unnest(rules) AS rule_name
    FROM stage_runs JOIN expected USING (stage)
    WHERE status = 'SUCCESS'
),
logged AS (SELECT run_id, rule_name, count(*) AS times FROM rule_log GROUP BY ALL),
checked AS (
    SELECT
        run_id, site, stage,
        min(rows_in - rows_out - coalesce(rows_dropped, 0) - coalesce(rows_deduped, 0))
            FILTER (stage <> 'gold') AS unaccounted_rows,
        (SELECT count(*) FROM rule_log WHERE rule_log.run_id = due.run_id) AS log_entries,
        count(*) FILTER (times IS NULL)::INTEGER AS missing_rules,
        count(*) FILTER (times > 1)::INTEGER AS repeated_rules
    FROM due LEFT JOIN logged USING (run_id, rule_name)
    GROUP BY run_id, site, stage
)
SELECT *, (
    missing_rules = 0 AND repeated_rules = 0 AND (stage = 'gold' OR unaccounted_rows = 0)
) IS TRUE AS is_consistent
FROM checked
