WITH stored AS ${upserted},
final_rows AS (SELECT * FROM stored WHERE is_final),
-- A row changes its group when it enters, and again when a later load replaces it.
moves AS (
    SELECT *, lead(load_no, 1, load_no) OVER ticket AS last_move
    FROM ${grouped(stored)}
    WINDOW ticket AS (PARTITION BY ticket_id, is_synthetic ORDER BY load_no)
)
SELECT * FROM ${sla_table(final_rows)} JOIN (
    SELECT category, building, priority, max(last_move) AS last_load
    FROM moves WHERE sla_hours IS NOT NULL GROUP BY ALL
) USING (category, building, priority)
