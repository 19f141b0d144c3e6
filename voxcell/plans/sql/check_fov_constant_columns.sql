SELECT FOVId, column_name, n_values FROM violations
