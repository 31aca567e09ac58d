-- The tickets as the dashboard cleans them.
WITH without_tokens AS (
    SELECT
        source_file,
        record_no,
        arrival,
        -- The texts that stand for a missing value.
        if(
            COLUMNS(* EXCLUDE (source_file, record_no, delivered_at, arrival)) IN (
                'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            ),
            NULL,
            COLUMNS(* EXCLUDE (source_file, record_no, delivered_at, arrival))
        )
    FROM ${deliveries}
),
surviving_rows AS ${survivors(without_tokens)},
unswapped_rows AS (
    SELECT (length(category) > 50) IS TRUE AS swapped, * REPLACE (
        if(length(category) > 50, NULL, coalesce(category, 'General')) AS category,
        if(length(category) > 50, category, description) AS description
    )
    FROM ${text_repaired(surviving_rows)}
)
SELECT * FROM ${typed(unswapped_rows)}
