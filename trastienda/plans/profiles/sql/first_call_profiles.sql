-- Uses: extract_call_profiles
SELECT * RENAME (seq AS call_seq) FROM extract_call_profiles QUALIFY seq = min(seq) OVER (PARTITION BY usuario_id)
