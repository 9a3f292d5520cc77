-- Uses: enrich_users
SELECT seq, usuario_id, nombre, apellido, telefono, edad, genero
FROM enrich_users
WHERE list_count([nombre, apellido, email, telefono, ciudad, edad, genero]) < 7
