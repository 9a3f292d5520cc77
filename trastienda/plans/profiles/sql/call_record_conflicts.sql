-- Uses: cleaned_profiles
WITH cells AS (
    UNPIVOT cleaned_profiles ON nombre, apellido, email, telefono, ciudad, edad, genero INTO NAME campo VALUE cell
)
SELECT usuario_id, campo, kept.cell AS stored_value, heard.cell AS call_value
FROM cells kept JOIN cells heard USING (usuario_id, campo)
WHERE kept.origin = 'stored' AND heard.origin = 'heard'
    AND kept.cell <> '' AND heard.cell <> '' AND kept.cell <> heard.cell
