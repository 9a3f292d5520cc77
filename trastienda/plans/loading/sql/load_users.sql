-- Uses: two_key_outcomes
SELECT seq, usuario_id, email, outcome FROM usuarios_lote JOIN two_key_outcomes USING (seq) WHERE tabla = 'usuarios'
