-- A text read as one of the ten categories.
SELECT CASE
    WHEN typed NOT IN ('', 'unknown', '???', 'delete me', 'test', 'asdf') AND length(typed) <= 50
    THEN coalesce(
        list_filter(known, lambda entry: list_contains(entry[2:], typed))[1][1],
        list_filter(known, lambda entry: list_bool_or(
            [contains(typed, spelling) OR contains(spelling, typed) FOR spelling IN entry[2:]]
        ))[1][1],
        'General'
    )
END
FROM (
    SELECT lower(${stripped($1)}) AS typed, [
        -- Each category, followed by its spellings.
        ['HVAC', 'hvac', 'a/c', 'ac', 'hvac system', 'air conditioning', 'heating/cooling',
            'heating cooling', 'climate control'],
        ['Electrical', 'electrical', 'electrical systems', 'elec', 'power', 'power issue'],
        ['Plumbing', 'plumbing', 'plumbing issue', 'water/plumbing', 'water issue'],
        ['Fire Safety', 'fire safety', 'fire/safety', 'fire alarm', 'sprinkler'],
        ['Elevator', 'elevator', 'elevator/escalator', 'vertical transport', 'lift'],
        ['Security', 'security', 'security systems', 'badge/access', 'access control'],
        ['Cleaning', 'cleaning', 'janitorial', 'housekeeping'],
        ['IT/Network', 'it/network', 'network', 'connectivity', 'it', 'wifi', 'it support'],
        ['Pest Control', 'pest control', 'pest', 'exterminator'],
        ['General', 'other', 'misc', 'general', 'general maintenance', 'maintenance']
    ] AS known
)
