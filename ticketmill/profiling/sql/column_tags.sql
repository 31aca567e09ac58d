WITH readings AS (
    SELECT
        column_name,
        value,
        ${as_timestamp(value)} AS as_time,
        ${as_cost(value)} AS as_number,
        lower(${stripped(value)}) IN (SELECT spelling FROM submitter_aliases) AS is_name,
        regexp_matches(value, '[A-Za-z0-9._-]+@[A-Za-z0-9-]+[.][A-Za-z]{2,}') AS has_email
    FROM ${ticket_fields} LEFT JOIN ${bronze_cells} USING (column_name)
)
SELECT
    column_name,
    count(value) AS filled,
    count(as_time) AS timestamp_values,
    count(as_number) AS number_values,
    count(*) FILTER (is_name) AS name_values,
    count(*) FILTER (has_email) AS email_values,
    CASE
        WHEN timestamp_values > filled / 2 THEN 'timestamp'
        WHEN number_values > filled / 2 THEN 'number'
        ELSE 'text'
    END AS type_tag,
    filled > 0 AND (100 * name_values >= filled OR 100 * email_values >= filled) AS is_personal
FROM readings
GROUP BY column_name
