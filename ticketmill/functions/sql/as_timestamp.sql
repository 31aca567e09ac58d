-- A text read as a timestamp.
SELECT if(year(moment) > 0, moment, NULL)
FROM (
    SELECT
        split_part(written, ' ', 1) AS day_part,
        substr(written, length(day_part) + 2) AS time_part,
        CASE
            WHEN regexp_full_match(day_part, '\d{4}-\d\d-\d\d')
                THEN try_strptime(day_part, '%Y-%m-%d')
            WHEN regexp_full_match(day_part, '\d\d?/\d\d?/\d{4}')
                THEN ifnull(try_strptime(day_part, '%m/%d/%Y'), try_strptime(day_part, '%d/%m/%Y'))
            WHEN regexp_full_match(day_part, '\d\d?-[A-Z]{3}-\d{4}')
                THEN try_strptime(day_part, '%d-%b-%Y')
        END::DATE AS calendar_day,
        CASE
            WHEN time_part = '' THEN TIMESTAMP '1900-01-01'
            WHEN regexp_full_match(time_part, '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                THEN try_strptime(time_part, ['%H:%M', '%H:%M:%S'])
            WHEN regexp_full_match(time_part, '(0?[1-9]|1[0-2]):[0-5]\d(:[0-5]\d)? [AP]M')
                THEN try_strptime(time_part, ['%I:%M %p', '%I:%M:%S %p'])
        END::TIME AS clock,
        CASE
            WHEN regexp_full_match(written, '\d{10}')
                THEN make_timestamp(TRY_CAST(written AS BIGINT) * 1000000)
            WHEN regexp_full_match(
                written,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
            )
                THEN try_strptime(left(written, 19), '%Y-%m-%dT%H:%M:%S')
                    + to_microseconds(rpad(regexp_extract(written, '\.(\d+)', 1), 6, '0')::BIGINT)
            ELSE calendar_day + clock
        END AS moment
    FROM (SELECT upper(${stripped($1)}) AS written)
)
