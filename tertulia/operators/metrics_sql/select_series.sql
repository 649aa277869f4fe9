SELECT metric, labels, ts, value FROM metric_samples
WHERE metric = 'http_requests_total'
  AND regexp_full_match(coalesce(regexp_extract(labels, '[{,]endpoint="([^"]*)"', 1), ''), '/(messages|chats)')
  AND NOT regexp_full_match(coalesce(regexp_extract(labels, '[{,]status_code="([^"]*)"', 1), ''), '2..')
