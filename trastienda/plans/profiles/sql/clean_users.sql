-- Uses: cleaned_profiles
SELECT seq, usuario_id, nombre, apellido, email, telefono, ciudad, genero
FROM cleaned_profiles
WHERE origin = 'incoming'
