"""CSV round trips, catalog loading and the versioned work-order merge."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import sf_dir
from fleetwise.operators.measures import numeric_only_sum
from fleetwise.operators.merge import merge_work_orders
from fleetwise.plans.cleaning import merge_export
from fleetwise.schemas import RAW_SCHEMAS, TECHNICIANS_RAW, WORK_ORDERS_CLEAN, WORK_ORDERS_RAW
from fleetwise.sources import versioned
from fleetwise.sources.catalog import load_raw_tables
from fleetwise.sources.csv import csv_scan_inferred, csv_scan_typed, csv_sink, needs_whole_files
from fleetwise.sources.tables import read_table


def test_typed_csv_reads_crlf_rupee_quotes_booleans_and_blanks(spark):
    folder = tempfile.mkdtemp(prefix="fleetwise-csv-")
    path = os.path.join(folder, "technicians.csv")
    # A made-up staff export: CRLF line ends, a quoted comma, a rupee sign,
    # True/False, an empty (null) field and a quoted empty string.
    text = ("technician_id,name,grade,mro_base,annual_salary_inr,license_type,years_experience,is_active\r\n"
            'TEC000001,"Rao, Anil",L1,"₹ base",370000.00,Cat A,3,True\r\n'
            'TEC000002, Mia ,L2,,450000.50,"",,False\r\n')
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    rows = {r.technician_id: r for r in csv_scan_typed(spark, path, "technicians").collect()}
    assert rows["TEC000001"].name == "Rao, Anil" and rows["TEC000001"].mro_base == "₹ base"
    assert rows["TEC000001"].is_active is True and rows["TEC000002"].is_active is False
    assert rows["TEC000002"].name == " Mia " and rows["TEC000002"].mro_base is None
    assert rows["TEC000002"].license_type == "" and rows["TEC000002"].years_experience is None
    assert rows["TEC000002"].annual_salary_inr == Decimal("450000.50")


def test_typed_csv_fails_on_malformed_rows(spark):
    folder = tempfile.mkdtemp(prefix="fleetwise-csv-")
    path = os.path.join(folder, "technicians.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("technician_id,name,grade,mro_base,annual_salary_inr,license_type,years_experience,is_active\n"
                "TEC000001,A,L1,B,1.00,Cat A,not-a-number,True\n")
    with pytest.raises(Exception):
        csv_scan_typed(spark, path, "technicians").collect()


def test_sink_and_typed_scan_round_trip(spark):
    rows = [Row(technician_id="T1", name="Åsa, \"Q\"", grade="L1", mro_base="", annual_salary_inr=Decimal("1.50"),
                license_type=None, years_experience=2, is_active=True)]
    df = spark.createDataFrame(rows, TECHNICIANS_RAW)
    out = tempfile.mkdtemp(prefix="fleetwise-csv-") + "/t"
    text = df.select(*[F.when(F.col(c), "True").when(~F.col(c), "False").alias(c) if c == "is_active"
                       else F.col(c) for c in df.columns])
    csv_sink(text, out)
    csv_sink(text, out)  # replacing earlier output
    back = csv_scan_typed(spark, out, "technicians")
    assert back.collect() == df.collect()


def test_inferred_scan_types(spark):
    folder = tempfile.mkdtemp(prefix="fleetwise-csv-")
    path = os.path.join(folder, "r.csv")
    with open(path, "w") as f:
        f.write("sensor_record_id,reading_date,egt_celsius,anomaly_flag\nSNS1,2024-01-02,872.4,0\nSNS2,2024-01-03,,1\n")
    df = csv_scan_inferred(spark, path)
    assert dict(df.dtypes) == {"sensor_record_id": "string", "reading_date": "date", "egt_celsius": "double",
                               "anomaly_flag": "int"}
    assert df.orderBy("sensor_record_id").collect()[1].egt_celsius is None


def test_load_raw_tables_replaces_tables(spark):
    folder = tempfile.mkdtemp(prefix="fleetwise-csv-")
    path = os.path.join(folder, "technicians.csv")
    with open(path, "w") as f:
        f.write("technician_id,name,grade,mro_base,annual_salary_inr,license_type,years_experience,is_active\n"
                "TEC000001,A,L1,B,1.00,Cat A,3,True\n")
    loc = tempfile.mkdtemp(prefix="fleetwise-db-")
    for _ in range(2):
        counts = load_raw_tables(spark, {"technicians": path}, "fleetwise_test_raw", loc).collect()
        assert [(r.table_name, r.total_rows) for r in counts] == [("technicians", 1)]


def test_stored_rows_are_counted_while_they_are_written(spark, tmp_path):
    header = "technician_id,name,grade,mro_base,annual_salary_inr,license_type,years_experience,is_active\n"
    row = "TEC000001,A,L1,B,1.00,Cat A,3,True\n"  # made up, and in the file three times
    for name, text in {"technicians": header + 3 * row + ",,,,,,,\n", "parts_inventory": ",".join(RAW_SCHEMAS["parts_inventory"].names) + "\n"}.items():
        (tmp_path / f"{name}.csv").write_text(text)
    counts = load_raw_tables(spark, {n: str(tmp_path / f"{n}.csv") for n in ("technicians", "parts_inventory")}, "fleetwise_test_counts", str(tmp_path / "db"))
    assert {r.table_name: r.total_rows for r in counts.collect()} == {"technicians": 4, "parts_inventory": 0}
    assert spark.table("fleetwise_test_counts.technicians").count() == 4
    assert counts.inputFiles() == []  # the tables are not read again


def _wo(spark, rows):
    base = {f.name: None for f in WORK_ORDERS_RAW.fields}
    return spark.createDataFrame([Row(**{**base, **r}) for r in rows], WORK_ORDERS_RAW)


def test_merge_inserts_and_replaces(spark):
    target = spark.createDataFrame([], WORK_ORDERS_CLEAN)
    first = merge_work_orders(target, _wo(spark, [{"work_order_id": "wo000000001", "status": "Open"},
                                                  {"work_order_id": "WO000000002", "status": "Open"}]))
    second = merge_work_orders(first, _wo(spark, [{"work_order_id": "WO000000001", "status": "Closed"},
                                                  {"work_order_id": "WO000000003", "status": "Open"}]))
    got = {r.work_order_id: r.status for r in second.collect()}
    assert got == {"WO000000001": "Closed", "WO000000002": "Open", "WO000000003": "Open"}


def test_versioned_merge_is_idempotent_and_ignores_unfinished_versions(spark):
    data = sf_dir("odd")
    export = read_table(spark, data, "work_orders")
    root = tempfile.mkdtemp(prefix="fleetwise-merge-")
    once = merge_export(spark, export, root)
    # A stopped run leaves a version folder without its commit marker.
    os.makedirs(os.path.join(root, "v=000099"))
    twice = merge_export(spark, export, root)
    assert versioned.committed_versions(spark, root) == [1, 2]
    assert once.count() == twice.count() == twice.select("work_order_id").distinct().count()
    ids = export.select(F.when(F.lower(F.substring("work_order_id", 1, 2)) == "wo",
                               F.concat(F.lit("WO"), F.substring("work_order_id", 3, 100)))
                        .otherwise(F.col("work_order_id")).alias("id")).distinct()
    assert twice.count() == ids.filter(F.col("id").isNotNull()).count()
    assert twice.exceptAll(once).count() == 0


def test_merge_touches_only_the_ranges_of_its_ids(spark, tmp_path):
    root = str(tmp_path / "orders")
    merge_export(spark, _wo(spark, [{"work_order_id": i, "status": "Open"} for i in ("WO000000001", "wo000000002", "WO007000001", "X-1", "", None)]), root)
    merged = merge_export(spark, _wo(spark, [{"work_order_id": "Wo007000001", "status": "Closed"}, {"work_order_id": "WO007000002", "status": "Open"}]), root)
    assert {r.work_order_id: r.status for r in merged.collect()} == {
        "WO000000001": "Open", "WO000000002": "Open", "WO007000001": "Closed", "WO007000002": "Open", "X-1": "Open", "": "Open"}
    assert {part: "v=000002" in path for part, path in versioned.newest_parts(spark, root).items()} == {0: False, 7: True, -1: False}
    same = merge_export(spark, _wo(spark, []), root)
    assert same.count() == 6


@pytest.mark.parametrize("text, whole", [  # made-up lines: quotes in pairs or not, and blanks
    ('1,"x"\n', False), ('1,"x\ny"\n', True), ('"x""\n', True), ("1, \n", False), ("\n", False), ("  \n", True), ("\t\n", True), ("", False)])
def test_line_breaks_in_fields_and_blank_lines_need_whole_files(spark, tmp_path, text, whole):
    (tmp_path / "notes.csv").write_text("id,note\n1,a\n" + text)
    assert needs_whole_files(spark, str(tmp_path / "notes.csv")) is whole


def test_standard_csv_round_trip(spark, tmp_path):
    # Made-up values with everything that CSV has to quote.
    values = ['plain', 'say "yes"', "a,b", "back\\slash", '\\"', "line\nbreak", " blanks ", '""', "", None]
    path = tmp_path / "given.csv"
    with path.open("w", newline="") as file:
        file.write("id,note\n")
        for i, v in enumerate(values):
            field = "" if v is None else '"' + v.replace('"', '""') + '"'
            file.write(f"{i},{field}\n")
    df = csv_scan_typed(spark, str(path), T.StructType([T.StructField("id", T.IntegerType()), T.StructField("note", T.StringType())]))
    assert [r.note for r in df.orderBy("id").collect()] == values
    csv_sink(df.coalesce(1), f"{tmp_path}/out")
    (part,) = (tmp_path / "out").glob("part-*.csv")
    with part.open(newline="") as file:
        assert [r[1] for r in csv.reader(file)] == ["note", *(v or "" for v in values)]
    path.write_text("id,note\n1,a,b\n")
    with pytest.raises(Exception, match="MALFORMED_CSV_RECORD"):
        csv_scan_typed(spark, str(path), df.schema).collect()


def test_plain_number_sum_keeps_long_numbers(spark):
    cells = spark.createDataFrame([("12345678901234567.89",), ("1\n",), ("-2.5",), ("1,000",), (None,)], "parts_cost_inr string")
    row = numeric_only_sum(cells).first()
    assert (str(row[0]), row[1], row[2]) == ("12345678901234565.39", 2, 2)


@pytest.mark.parametrize("last, shared", [("plain", True), ('"say ""yes"", twice"', True), ('"line\nbreak"', False), ('"""\n"""', False)])
def test_many_tasks_share_a_csv_unless_a_field_holds_a_line_break(spark, tmp_path, last, shared):
    path = tmp_path / "notes.csv"
    path.write_text("id,note\n" + "".join(f'{i},"note, {i}"\n' for i in range(2000)) + f"2000,{last}\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = csv_scan_typed(spark, str(path), T.StructType([T.StructField("id", T.IntegerType()), T.StructField("note", T.StringType())]))
        assert (df.select(F.spark_partition_id()).distinct().count() > 1) == shared
        rows = dict(map(tuple, df.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert rows == {i: f"note, {i}" for i in range(2000)} | {2000: next(csv.reader([last]) if shared else csv.reader(last.splitlines(True)))[0]}
