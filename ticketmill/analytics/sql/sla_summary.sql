SELECT * EXCLUDE (avg_resolution_hrs, median_resolution_hrs) FROM ${sla_performance}
