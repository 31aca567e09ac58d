SELECT tickets.*, ${load_no} AS load_no
FROM ${silver_tickets} AS tickets JOIN ${bronze} ON _row_hash = _bronze_row_hash
