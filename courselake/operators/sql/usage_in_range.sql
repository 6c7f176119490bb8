SELECT DISTINCT log_id, user_id, session_id, action_type, entity_type, entity_id, duration_sec, created_at
FROM interaction_logs
WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00' AND created_at < TIMESTAMP '2026-02-01 00:00:00'
