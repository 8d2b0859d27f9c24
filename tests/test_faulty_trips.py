"""Splitting clean from faulty trips, and switching a table between versions."""

from taxilake.operators.quality import with_fault_reasons
from taxilake.plans import layers as L
from taxilake.session import run_folder
from taxilake.sinks.layers import Lakehouse, table_location
from taxilake.sources.trips import read_landed_trips


def test_clean_trips_stay_clean(spark, odd):
    root = run_folder(spark, "test-faulty")
    p, trips = L.Pipeline(Lakehouse(spark, root), f"{root}/export"), read_landed_trips(spark, odd)
    faulty = L.split_faulty_trips(p, trips)
    clean = p.read(L.CLEAN)
    assert clean.columns == trips.columns and 0 < clean.count() == trips.count() - faulty.count()
    assert with_fault_reasons(clean).where("size(reasons) > 0").isEmpty()


def test_a_table_moves_to_its_new_version(spark):
    lake = Lakehouse(spark, run_folder(spark, "test-versions"))
    seen = set()
    for k in range(3):
        rows = spark.range(k + 1) if k < 2 else spark.table("silver.small").selectExpr("id", "'x' as more")
        lake.replace_table(rows, "silver", "small")
        assert spark.table("silver.small").count() == min(k + 1, 2)
        seen.add(table_location(spark, "silver.small"))
    assert len(seen) == 3 and spark.table("silver.small").columns == ["id", "more"]
