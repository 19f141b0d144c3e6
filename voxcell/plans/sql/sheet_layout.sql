SELECT column_name, value, CellId, page, slot, n_cols, n_cols + 1 AS n_rows,
       CAST(slot // n_cols AS INTEGER) AS grid_row, CAST(slot % n_cols AS INTEGER) AS grid_col
FROM (SELECT *, CAST(floor(sqrt(count(*) OVER (PARTITION BY column_name, value, page)) + 0.5) AS INTEGER) AS n_cols
      FROM sheet_cells)
