"""Jobs that run again over what an earlier run left."""

from tertulia.plans import jobs
from tertulia.session import scratch_path
from tertulia.sources.tables import read_raw_tables
from tertulia.plans.warehouse import full_load


def test_second_booking_run_on_one_folder_adds_nothing(spark, small):
    root = scratch_path(spark, "repeat")
    full_load(spark, read_raw_tables(spark, small), root)
    first = jobs.create_bookings(spark, small, warehouse_dir=root).count()
    assert first > 0
    assert jobs.create_bookings(spark, small, warehouse_dir=root).count() == 0


def test_each_load_quarantines_its_rows_once(spark, small):
    root, raw = scratch_path(spark, "repeat"), read_raw_tables(spark, small)
    full_load(spark, raw, root)
    full_load(spark, raw, root)
    kept = spark.read.parquet(f"{root}/_quarantine/fact_messages").groupBy("version").count().collect()
    assert len(kept) == 2 and kept[0]["count"] == kept[1]["count"] > 0
