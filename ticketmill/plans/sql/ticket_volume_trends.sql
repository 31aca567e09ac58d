WITH silver AS ${silver} SELECT * FROM ${trend_table(silver)}
