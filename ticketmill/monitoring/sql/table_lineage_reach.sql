WITH RECURSIVE links AS (SELECT DISTINCT source_table, target_table FROM rule_log),
reached(upstream, downstream, hops) USING KEY (upstream, downstream) AS (
    SELECT source_table, target_table, 1 FROM links
    UNION ALL
    SELECT DISTINCT frontier.upstream, target_table, frontier.hops + 1
    FROM reached AS frontier
    JOIN links ON source_table = frontier.downstream
    ANTI JOIN recurring.reached AS known
        ON known.upstream = frontier.upstream AND known.downstream = target_table
)
SELECT * FROM reached WHERE upstream <> downstream
