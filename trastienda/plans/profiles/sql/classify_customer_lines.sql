-- Uses: spoken_lines
SELECT usuario_id, seq, line_no, line_text, question, rule_no FROM spoken_lines
