import math
from datetime import datetime, timezone


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def as_rows(records):
    rows = [tuple(norm(x) for x in r) for r in records]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)
