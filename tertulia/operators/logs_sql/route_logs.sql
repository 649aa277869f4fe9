SELECT ts, service, regexp_replace(container, '^/', '') AS container, line,
  CASE WHEN service = 'api' THEN 'api' WHEN service IN ('db', 'dw', 'metabase-db', 'temporal-postgres') THEN 'postgres'
       WHEN service IN ('spark-master', 'spark-worker') THEN 'spark' WHEN service = 'metabase' THEN 'metabase'
       WHEN service IN ('temporal', 'etl-worker') THEN 'temporal' END AS job
FROM log_lines WHERE service IN ('api', 'db', 'dw', 'metabase-db', 'temporal-postgres', 'spark-master', 'spark-worker', 'metabase', 'temporal', 'etl-worker')
