SELECT source_file, record_no, temporal_anomaly, resolution_hours, is_sla_breached
FROM ${typed(raw_tickets)}
