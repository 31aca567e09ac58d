-- One non-negative integer divided by another, ties going to the even integer.
CASE WHEN $2 > 0
    THEN $1 // $2 + (2 * ($1 % $2) > $2 OR 2 * ($1 % $2) = $2 AND $1 // $2 % 2 = 1)::INTEGER
END
