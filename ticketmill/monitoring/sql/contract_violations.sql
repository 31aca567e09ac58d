WITH silver AS ${silver}
SELECT * FROM (
    VALUES
    ('silver', 'unique', 'ticket_id',
        (SELECT count(ticket_id) - count(DISTINCT ticket_id) FROM silver)),
    ('silver', 'not_null', 'ticket_id', (SELECT count(*) FROM silver WHERE ticket_id IS NULL)),
    ('silver', 'not_null', '_bronze_row_hash',
        (SELECT count(*) FROM silver WHERE _bronze_row_hash IS NULL)),
    ('silver', 'max_length', 'ticket_id',
        (SELECT count(*) FROM silver WHERE length(ticket_id) > 30)),
    ('silver', 'max_length', 'category', (SELECT count(*) FROM silver WHERE length(category) > 30)),
    ('silver', 'max_length', 'priority', (SELECT count(*) FROM silver WHERE length(priority) > 10)),
    ('silver', 'max_length', 'status', (SELECT count(*) FROM silver WHERE length(status) > 20)),
    ('silver', 'max_length', 'building', (SELECT count(*) FROM silver WHERE length(building) > 50)),
    ('silver', 'max_length', 'submitted_by',
        (SELECT count(*) FROM silver WHERE length(submitted_by) > 50)),
    ('silver', 'max_length', 'assigned_to',
        (SELECT count(*) FROM silver WHERE length(assigned_to) > 50)),
    ('silver', 'precision', 'cost', (SELECT count(*) FROM silver WHERE cost >= 1e10)),
    ('silver', 'precision', 'resolution_hours',
        (SELECT count(*) FROM silver WHERE resolution_hours >= 1e8)),
    ('silver', 'foreign_key', '_bronze_row_hash',
        (SELECT count(*) FROM silver ANTI JOIN ${bronze} USING (_row_hash))),
    ('raw_tickets', 'unique', 'ticket_id',
        (SELECT count(ticket_id) - count(DISTINCT ticket_id) FROM raw_tickets)),
    ('raw_tickets', 'not_null', 'ticket_id',
        (SELECT count(*) FROM raw_tickets WHERE ticket_id IS NULL)),
    ('rule_log', 'foreign_key', 'run_id',
        (SELECT count(run_id) FROM rule_log ANTI JOIN stage_runs USING (run_id)))
) AS findings(table_name, rule, column_name, violations)
