-- The row that each load leaves for each ticket that it brings.
WITH real_rows AS (SELECT *, ${load_no} AS load_no FROM ${bronze} WHERE NOT ${is_junk}),
winning_rows AS (
    SELECT *, count(*) OVER ticket AS versions, arrival = max(arrival) OVER ticket AS is_final
    FROM ${with_synthetic_ids(real_rows)}
    WINDOW ticket AS (PARTITION BY ticket_id, is_synthetic)
    QUALIFY arrival = max(arrival) OVER (PARTITION BY ticket_id, is_synthetic, load_no)
)
SELECT * FROM ${cleaned(winning_rows)}
