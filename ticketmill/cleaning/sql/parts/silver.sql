-- The cleaned tickets, with their lineage.
WITH bronze_rows AS ${bronze}, surviving_rows AS ${survivors(bronze_rows)}
SELECT * FROM ${cleaned(surviving_rows)}
