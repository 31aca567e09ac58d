-- What a JSON object has under a key, if that is a string.
if(json_type($1, '$.$2') = 'VARCHAR', json_extract_string($1, '$.$2'), NULL)
