WITH silver AS ${silver} SELECT * FROM ${sla_table(silver)}
