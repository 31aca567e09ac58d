-- Whether a record is a test or system entry.
(lower(submitted_by) IN ('test', 'admin', 'system')
    OR lower(category) IN ('delete me', 'test', 'asdf')) IS TRUE
