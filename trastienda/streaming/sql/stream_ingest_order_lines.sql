-- Uses: fetched_lines
SELECT * EXCLUDE (clave) FROM fetched_lines
