WITH routed AS (SELECT ts, service, regexp_replace(container, '^/', '') AS container, line,
  CASE WHEN service = 'api' THEN 'api' WHEN service IN ('db', 'dw', 'metabase-db', 'temporal-postgres') THEN 'postgres'
       WHEN service IN ('spark-master', 'spark-worker') THEN 'spark' WHEN service = 'metabase' THEN 'metabase'
       WHEN service IN ('temporal', 'etl-worker') THEN 'temporal' END AS job
FROM log_lines WHERE service IN ('api', 'db', 'dw', 'metabase-db', 'temporal-postgres', 'spark-master', 'spark-worker', 'metabase', 'temporal', 'etl-worker')),
o AS (
  SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS outer_ok FROM routed
),
i AS (
  SELECT *, CASE WHEN outer_ok THEN regexp_replace(json_extract_string(line, '$.log'), '\n\z', '') END AS inner_text FROM o
),
j AS (
  SELECT *, CASE WHEN json_valid(inner_text) THEN json_type(inner_text) = 'OBJECT' ELSE false END AS inner_ok,
    coalesce(regexp_matches(inner_text, '(?s)^(.*?) - (.*?) - (.*?) - (.*)$'), false) AS plain FROM i
)
SELECT ts, job, container,
  CASE WHEN outer_ok THEN json_extract_string(line, '$.stream') END AS stream,
  CASE WHEN NOT outer_ok THEN NULL
       WHEN inner_ok THEN (CASE WHEN job = 'api' THEN json_extract_string(inner_text, '$.attrs.level') END)
       WHEN plain THEN regexp_extract(inner_text, '(?s)^(.*?) - (.*?) - (.*?) - (.*)$', 3) END AS level,
  CASE WHEN outer_ok AND inner_ok AND job = 'api' THEN json_extract_string(inner_text, '$.attrs.tag') END AS tag,
  CASE WHEN NOT outer_ok THEN line
       WHEN inner_ok THEN json_extract_string(inner_text, '$.attrs.message')
       WHEN plain THEN regexp_extract(inner_text, '(?s)^(.*?) - (.*?) - (.*?) - (.*)$', 4)
       ELSE inner_text END AS message
FROM j
