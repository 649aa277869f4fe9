"""Container log analytics: routing lines to jobs, parsing them, tailing and retention."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tertulia import DEFAULT_AS_OF

# Jobs and the services each one collects, matched on the whole service name.
LOG_ROUTES = (
    ("api", ("api",)),
    ("postgres", ("db", "dw", "metabase-db", "temporal-postgres")),
    ("spark", ("spark-master", "spark-worker")),
    ("metabase", ("metabase",)),
    ("temporal", ("temporal", "etl-worker")),
)

# 'time - logger - LEVEL - message': the first three ' - ' separators split it.
PLAIN_LOG_PATTERN = r"(?s)^(.*?) - (.*?) - (.*?) - (.*)$"


def route_logs(logs: DataFrame, routes=LOG_ROUTES) -> DataFrame:
    """Assign each line a job by its service; drop other services; strip the container's leading '/'."""
    job = None
    for name, services in routes:
        cond = F.col("service").isin(*services)
        job = F.when(cond, F.lit(name)) if job is None else job.when(cond, F.lit(name))
    routed = logs.withColumn("job", job).filter(F.col("job").isNotNull())
    return routed.select(
        "ts", "service", F.regexp_replace("container", "^/", "").alias("container"), "line", "job"
    )


def _is_json_object(text: Column) -> Column:
    return F.json_object_keys(text).isNotNull()


def parse_logs(routed: DataFrame) -> DataFrame:
    """Outer JSON envelope, then inner JSON attributes or plain 'time - logger - LEVEL - message' text."""
    line = F.col("line")
    outer = _is_json_object(line)
    inner = F.regexp_replace(F.get_json_object(line, "$.log"), r"\n\z", "")
    inner_json = _is_json_object(inner)
    plain = F.coalesce(inner.rlike(PLAIN_LOG_PATTERN), F.lit(False))
    is_api = F.col("job") == "api"
    message = (
        F.when(~outer, line)
        .when(inner_json, F.get_json_object(inner, "$.attrs.message"))
        .when(plain, F.regexp_extract(inner, PLAIN_LOG_PATTERN, 4))
        .otherwise(inner)
    )
    level = (
        F.when(~outer, F.lit(None))
        .when(inner_json, F.when(is_api, F.get_json_object(inner, "$.attrs.level")))
        .when(plain, F.regexp_extract(inner, PLAIN_LOG_PATTERN, 3))
    )
    tag = F.when(outer & inner_json & is_api, F.get_json_object(inner, "$.attrs.tag"))
    stream = F.when(outer, F.get_json_object(line, "$.stream"))
    return routed.select(
        "ts", "job", "container", stream.alias("stream"), level.cast("string").alias("level"),
        tag.cast("string").alias("tag"), message.alias("message"),
    )


def _selector(matchers) -> Column:
    cond = F.lit(True)
    for name, op, value in matchers:
        v = F.col(name)
        if op == "=":
            cond = cond & (v == value)
        elif op == "!=":
            cond = cond & (v != value)
        elif op == "=~":
            cond = cond & v.rlike(f"^(?:{value})$")
        elif op == "!~":
            cond = cond & ~v.rlike(f"^(?:{value})$")
        else:
            raise ValueError(f"unknown matcher {op!r}")
    return cond


def tail_logs(routed: DataFrame, matchers=(("job", "=", "temporal"),), limit: int = 1000) -> DataFrame:
    """The newest lines matching a job/container selector, at most ``limit`` (a top-k, never a full sort)."""
    top = routed.filter(_selector(matchers)).orderBy(F.desc("ts"), F.asc("line")).limit(limit)
    from pyspark.sql import Window

    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("ts"), F.asc("line"))).cast("int"))
    return ranked.select("rank", "ts", "container", "line")


def retention_cutoff(as_of: datetime, max_age_hours: int) -> datetime:
    return as_of - timedelta(hours=max_age_hours)


def apply_retention(df: DataFrame, max_age_hours: int, as_of: datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Split rows into retained (``ts >= as_of - max_age``, future rows included) and expired.

    The cut-off is a literal, so on day-partitioned storage whole expired
    days are pruned at the scan and only the boundary day is filtered.
    """
    cut = F.lit(retention_cutoff(as_of, max_age_hours)).cast("timestamp")
    return df.filter(F.col("ts") >= cut), df.filter(F.col("ts") < cut)


def retention_counts(name: str, df: DataFrame, max_age_hours: int, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    cut = F.lit(retention_cutoff(as_of, max_age_hours)).cast("timestamp")
    return df.agg(
        F.count_if(F.col("ts") >= cut).alias("kept"), F.count_if(F.col("ts") < cut).alias("dropped")
    ).select(F.lit(name).alias("table"), "kept", "dropped")
