-- The latest Tuesday on or before a time.
($1)::DATE - ((isodow($1) + 5) % 7)::INTEGER
