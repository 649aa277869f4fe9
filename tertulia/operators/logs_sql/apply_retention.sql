SELECT 'log_lines' AS "table", count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2024-01-27 12:00:00+00') AS kept,
  count(*) FILTER (WHERE ts < TIMESTAMPTZ '2024-01-27 12:00:00+00') AS dropped FROM log_lines
UNION ALL
SELECT 'metric_samples', count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2024-01-26 04:00:00+00'),
  count(*) FILTER (WHERE ts < TIMESTAMPTZ '2024-01-26 04:00:00+00') FROM metric_samples
