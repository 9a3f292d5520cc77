-- Uses: checked_cells
SELECT tabla, seq, columna, violation FROM checked_cells WHERE violation IS NOT NULL
