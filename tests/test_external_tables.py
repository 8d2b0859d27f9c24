"""External tables of any description, and text that looks like a NULL marker."""

import datetime as dt
from collections import Counter

import pytest

from taxilake.operators.sample import FILE_ROW, stratified_sample
from taxilake.session import run_folder
from taxilake.sinks.external import ExternalTable
from taxilake.sinks.files import append_csv, read_csv_folder
from taxilake.sources.zones import NULL_MARKER, read_zone_csv, write_zone_csv

ROWS = [(1, 5, "a b", dt.datetime(2025, 5, 1, 0, 0, 0, 1), 0.1), (1, 5, "a b", dt.datetime(2025, 5, 1, 0, 0, 0, 1), 0.1), (2, None, None, None, None), (3, 7, "x=/'`%é", None, -0.0)]


@pytest.mark.parametrize("format", ["parquet", "json"])
@pytest.mark.parametrize("partitions", [(), ("code",), ("text", "code")])
def test_saved_rows_read_back(spark, format, partitions):
    rows = spark.createDataFrame(ROWS, "id int, code bigint, text string, at timestamp_ntz, amount double")
    path = f"{run_folder(spark, 'test-external')}/it's here"
    table = ExternalTable("export.caller_s_table", path, format, partitions)
    counted = lambda df: Counter(tuple(r) for r in df.select(*rows.columns).collect())
    for _ in range(2):
        table.save(rows.where("id < 3"), "overwrite")
        back = table.save(rows.where("id = 3"))
        assert dict(back.dtypes) == dict(rows.dtypes) and counted(back) == counted(rows)
    other = ExternalTable("export.other_name", path, format, partitions)
    assert counted(other.register(spark, rows.schema)) == counted(rows)
    assert counted(spark.table("export.caller_s_table")) == counted(rows)


def test_text_like_a_null_marker_stays_text(spark):
    texts = [None, "", "\\N", "\\\\N", "\\\\\\N", "\\n", "N", "\\N "]
    rows = spark.createDataFrame([(k, text, text, None) for k, text in enumerate(texts)], "LocationID int, Borough string, Zone string, service_zone string")
    path = run_folder(spark, "test-marker")
    append_csv(rows, f"{path}/a", null_value=NULL_MARKER)
    write_zone_csv(rows, f"{path}/b")
    for back in (read_csv_folder(spark, f"{path}/a", rows.schema, NULL_MARKER), read_zone_csv(spark, f"{path}/b")):
        assert [r.Zone for r in sorted(back.collect())] == texts


def test_repeated_rows_are_drawn_one_by_one(spark):
    path = run_folder(spark, "test-sample")
    spark.range(20000).selectExpr("1 as same").write.parquet(path)
    drawn = [stratified_sample(spark.read.parquet(path), 0.01, seed, FILE_ROW).count() for seed in (1, 1, 2)]
    assert drawn[0] == drawn[1] and all(140 <= n <= 260 for n in drawn)
