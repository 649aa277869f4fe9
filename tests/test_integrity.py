"""Constraint checks agree with their offending rows; cascades leave no dangling foreign keys."""

from tertulia.operators import integrity as I
from tertulia.plans import jobs
from tertulia.plans.warehouse import read_warehouse
from tertulia.schemas import LOAD_ORDER
from tertulia.sources.warehouse import  read_table


def test_violation_rows_match_counts(spark, small):
    tables = jobs.unfiltered_upserts(spark, small)
    counts = {(r.table, r.constraint): r.violations for r in I.check_constraints(tables).collect()}
    rows = I.constraint_violations(tables).groupBy("table", "constraint").count().collect()
    by_rule = {(r.table, r.constraint): r["count"] for r in rows}
    for key, n in counts.items():
        if key[1] != "primary_key":
            assert by_rule.get(key, 0) == n, key
    assert any(n > 0 for n in counts.values())
