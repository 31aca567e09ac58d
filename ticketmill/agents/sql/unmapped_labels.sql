SELECT * FROM ${distinct_labels} ANTI JOIN ${latest_mapping} USING (raw)
