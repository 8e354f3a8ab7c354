SELECT drop_file, feed, gate_column, data_rows, violations, violations = 0 AS passed
FROM drop_gates
