-- The size of each layer's tables, given bronze and silver.
VALUES
    ('bronze.raw_tickets', (SELECT count(*) FROM $1)),
    ('silver.tickets', (SELECT count(*) FROM $2)),
    ('gold.sla_performance', (SELECT count(*) FROM ${sla_table($2)})),
    ('gold.vendor_performance', (SELECT count(DISTINCT assigned_to) FROM $2)),
    ('gold.ticket_volume_trends', (SELECT count(*) FROM ${trend_table($2)}))
