"""Log routing and parsing on lines written for the tests."""

import json
from datetime import datetime

from tertulia.operators import logs as LG

SCHEMA = "ts timestamp, service string, container string, line string"
T = datetime(2024, 1, 30, 10)


def test_route_and_parse(spark):
    api_inner = json.dumps({"attrs": {"tag": "api", "level": "info", "message": "hola"}})
    rows = [
        (T, "api", "/c-api-1", json.dumps({"log": api_inner + "\n", "stream": "stdout", "time": "t"})),
        (T, "etl-worker", "/c-etl", json.dumps({"log": "2024-01-30 10:00:00 - etl.job - ERROR - boom - again\n",
                                                 "stream": "stderr"})),
        (T, "db", "c-db", '{"log": "truncated'),
        (T, "spark-worker", "/w", json.dumps({"log": json.dumps({"attrs": {"level": "warn", "message": "m"}}),
                                               "stream": "stdout"})),
        (T, "nginx", "/n", "ignored"),
    ]
    routed = LG.route_logs(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.job, r.container) for r in routed.collect()) == [
        ("api", "c-api-1"), ("postgres", "c-db"), ("spark", "w"), ("temporal", "c-etl")]
    parsed = {r.job: (r.stream, r.level, r.tag, r.message) for r in LG.parse_logs(routed).collect()}
    assert parsed["api"] == ("stdout", "info", "api", "hola")
    assert parsed["temporal"] == ("stderr", "ERROR", None, "boom - again")
    assert parsed["postgres"] == (None, None, None, '{"log": "truncated')
    assert parsed["spark"] == ("stdout", None, None, "m")


def test_retention_keeps_boundary_and_future(spark):
    from datetime import timedelta

    from tertulia import DEFAULT_AS_OF

    at = DEFAULT_AS_OF.replace(tzinfo=None)
    rows = [(at - timedelta(hours=168), "api", "/a", "x"), (at - timedelta(hours=169), "api", "/a", "y"),
            (at + timedelta(hours=1), "api", "/a", "z")]
    r = LG.retention_counts("log_lines", spark.createDataFrame(rows, SCHEMA), 168).first()
    assert (r.kept, r.dropped) == (2, 1)
