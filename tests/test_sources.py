"""Export readers: delimiter choice, exact text round trips and JSON routing."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ovenlytics.sources import files
from ovenlytics.sources.tables import ROWS_PER_TASK, read_table

# Made-up order lines for the test, with the awkward cells real exports carry: quotes,
# delimiters and line breaks inside cells, Arabic digits, blanks and stray spaces.
ROWS = [
    {"line_seq": "1", "order_no": "A-1", "customer": "سارة ٠٥٥١٢٣٤٥٦٧", "note": "no nuts, please\nring twice",
     "qty": "٢", "order_total": "1,250.50 SAR"},
    {"line_seq": "2", "order_no": "", "customer": 'Ali "the baker"', "note": "a;b|c\td", "qty": " 2 pcs ",
     "order_total": ""},
    {"line_seq": "3", "order_no": "A-1", "customer": "", "note": "", "qty": "-3", "order_total": "free"},
]
COLUMNS = list(ROWS[0])


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="ovenlytics-sources-")


@pytest.mark.parametrize("header,want", [
    ("a\tb\tc", "\t"), ("a;b;c", ";"), ("a|b|c", "|"), ("a,b,c", ","), ("single", ","),
    ("a,b;c\td", "\t"),
])
def test_sniff_delimiter_tries_tab_first(header, want):
    assert files.sniff_delimiter(header) == want


@pytest.mark.parametrize("sep", ["\t", ",", ";", "|"])
def test_delimited_round_trip_is_exact(spark, folder, sep):
    df = spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in ROWS], COLUMNS)
    path = os.path.join(folder, "export")
    files.write_delimited(df, path, sep)
    back = files.read_delimited(spark, path)
    assert back.columns == COLUMNS
    assert dict(back.dtypes) == {c: "string" for c in COLUMNS}
    assert sorted(map(tuple, back.collect())) == sorted(tuple(r[c] for c in COLUMNS) for r in ROWS)


def test_delimited_missing_cells_read_as_blank(spark, folder):
    path = os.path.join(folder, "short.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("order_no;qty;note\nB-7;;\n;3;x\n")
    rows = sorted(map(tuple, files.read_delimited(spark, path).collect()))
    assert rows == [("", "3", "x"), ("B-7", "", "")]


def test_write_delimited_never_overwrites(spark, folder):
    df = spark.createDataFrame([("1",)], ["a"])
    path = os.path.join(folder, "once")
    files.write_delimited(df, path)
    with pytest.raises(Exception):
        files.write_delimited(df, path)
    assert files.read_delimited(spark, path).count() == 1


def _write_json(folder, name, records):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        for r in records:
            fh.write(json.dumps(r, ensure_ascii=False) + "\n")
    return path


def test_json_with_order_id_goes_through_database_conformer(spark, folder):
    # Made-up database rows; the second lacks most fields.
    path = _write_json(folder, "db.json", [
        {"id": 5, "order_id": "X1", "order_number": "100", "branch_name": "Torta - الروضة",
         "quantity": "", "product_total_amount": "", "pickup_datetime": "2026-02-01T13:30:00+00:00",
         "delivery_date": "", "pickup_time": ""},
        {"id": 6, "order_id": "", "product_name": "كيكة"},
    ])
    out = {r["line_seq"]: r for r in files.read_json_orders(spark, path).collect()}
    assert set(out) == {5, 6}
    assert out[5]["qty"] == "1" and out[5]["item_total"] == "0"
    assert out[5]["date_raw"] == "2026-02-01" and out[5]["store_text"] == "Torta - الروضة"
    assert out[6]["product"] == "كيكة" and out[6]["order_no"] == "" and out[6]["date_raw"] == ""


def test_json_without_order_id_is_read_as_sheet_lines(spark, folder):
    # Made-up sheet rows under display headers.
    path = _write_json(folder, "sheet.json", [
        {"line_seq": 1, "Order No": "9", "Product": "Cake", "Quantity": "٣", "Variety": ""},
        {"line_seq": 2, "Order No": "9", "Product": "Candles"},
    ])
    out = {r["line_seq"]: r for r in files.read_json_orders(spark, path).collect()}
    assert out[1]["order_no"] == "9" and out[1]["product"] == "Cake" and out[1]["qty"] == "٣"
    assert out[2]["filling"] == "" and out[2]["order_id"] == ""


def test_a_task_cleanses_a_bounded_number_of_rows(spark, folder):
    rows = 250_000 * spark.sparkContext.defaultParallelism
    spark.range(rows).withColumnRenamed("id", "line_seq").coalesce(1).write.parquet(os.path.join(folder, "lines.parquet"))
    lines = read_table(spark, folder, "lines")
    sizes = [r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == rows and max(sizes) < 1.1 * ROWS_PER_TASK
