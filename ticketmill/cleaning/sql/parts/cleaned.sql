-- A table after all of silver's field rules.
WITH mended_rows AS ${text_repaired($1)}, unswapped_rows AS ${swaps_repaired(mended_rows)}
SELECT *, _row_hash AS _bronze_row_hash FROM ${typed(unswapped_rows)}
