WITH agg AS (
  SELECT count(*) AS total_shown,
         sum(CASE WHEN lower(rtrim(status)) = 'clicked' THEN 1 ELSE 0 END) AS clicked,
         sum(CASE WHEN lower(rtrim(status)) = 'enrolled' THEN 1 ELSE 0 END) AS enrolled,
         sum(CASE WHEN lower(rtrim(status)) = 'ignored' THEN 1 ELSE 0 END) AS ignored
  FROM recommendations)
SELECT total_shown, CAST(clicked AS BIGINT) AS clicked, CAST(enrolled AS BIGINT) AS enrolled,
       CAST(ignored AS BIGINT) AS ignored,
       CASE WHEN total_shown > 0 THEN CAST(CAST((20000 * (clicked + enrolled) + total_shown) // (2 * total_shown) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) END AS click_through_rate_pct,
       CASE WHEN total_shown > 0 THEN CAST(CAST((20000 * enrolled + total_shown) // (2 * total_shown) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) END AS conversion_rate_pct
FROM agg
