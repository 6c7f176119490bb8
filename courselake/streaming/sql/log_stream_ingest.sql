WITH l AS (SELECT DISTINCT *, received_at > created_at + INTERVAL 1 HOUR AS late FROM interaction_logs)
SELECT CAST(created_at AS DATE) AS event_date,
       count(*) FILTER (WHERE NOT late) AS rows_written,
       count(*) FILTER (WHERE late) AS rows_late
FROM l GROUP BY 1
