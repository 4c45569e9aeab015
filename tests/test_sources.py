"""Readers and the positional line parser on small files written by the tests."""

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrite.operators import request_log as log_ops
from ferrite.operators.delimited import parse_delimited
from ferrite.schemas import REQUEST_LOG_TEXT, TRAFFIC_JSON
from ferrite.session import work_dir
from ferrite.sources import read_csv_inferred, read_csv_schema, read_json, read_key_value, read_lines
from ferrite.streaming.runner import start_stream

# Made-up log lines: a normal row, padded fields, a short row and a NULL-looking latency.
LOG_LINES = [
    "10.0.0.1,2024-03-04 10:00:00,GET,/users,400,87",
    "10.0.0.2, 2024-03-04 10:00:01,get,/users ,200, 9",
    "10.0.0.3,2024-03-04 11:00:00,POST,/users",
    "10.0.0.4,bad,GET,/users,500,-",
]


def _write(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("".join(line + "\n" for line in lines))
    return path


def test_positional_parse_equals_csv_reader(spark):
    folder = work_dir(spark, "lines")
    _write(folder, "log.csv", LOG_LINES)
    by_reader = read_csv_schema(spark, folder, REQUEST_LOG_TEXT)
    by_position = parse_delimited(read_lines(spark, folder), REQUEST_LOG_TEXT)
    assert sorted(map(tuple, by_reader.collect()), key=repr) == sorted(map(tuple, by_position.collect()), key=repr)
    typed = {r.ip: r for r in log_ops.type_request_lines(read_lines(spark, folder)).collect()}
    assert typed["10.0.0.1"].latency == 87 and typed["10.0.0.2"].latency == 9
    assert typed["10.0.0.2"].ts is not None and typed["10.0.0.4"].ts is None
    assert typed["10.0.0.3"].status_code is None and typed["10.0.0.3"].latency is None


def test_positional_parse_types_fields_and_keeps_bad_ones_null(spark):
    lines = spark.createDataFrame([("a,1,2.5",), ("b,x,",), (None,), ("c",)], "value string")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField("d", T.DoubleType())])
    got = [tuple(r) for r in parse_delimited(lines, schema).collect()]
    assert sorted(got, key=repr) == sorted([("a", 1, 2.5), ("b", None, None), (None, None, None), ("c", None, None)], key=repr)


def test_positional_parse_on_a_text_stream(spark):
    root = work_dir(spark, "line-stream")
    _write(root + "/in", "part-0.txt", LOG_LINES)
    lines = spark.readStream.schema("value string").text(root + "/in")
    hits = log_ops.requests_with_status_endpoint(log_ops.type_request_lines(lines))
    run = start_stream(hits.select("ip", "latency"), root + "/out", root + "/checkpoint", "files").wait(600)
    assert [tuple(r) for r in run.result(spark).collect()] == [("10.0.0.1", 87)]


def test_csv_with_header_infers_types(spark):
    folder = work_dir(spark, "inferred")
    _write(folder, "p.csv", ["id,age,name", "1,20.5,a", "2,,b"])
    df = read_csv_inferred(spark, folder)
    assert dict(df.dtypes) == {"id": "int", "age": "double", "name": "string"}


def test_json_with_declared_schema_reads_bad_lines_as_null(spark):
    folder = work_dir(spark, "json")
    good = json.dumps({"id": "a", "domain": "x.example", "count": 2, "time": "2024-03-04T10:00:00"})
    _write(folder, "t.json", [good, '{"id": "b", "count": "3"', ""])
    rows = read_json(spark, folder, TRAFFIC_JSON).collect()
    assert [r.id for r in rows if r.id is not None] == ["a"]
    assert all(r["count"] in (2, None) for r in rows)


def test_key_value_lines_have_typed_keys_and_null_blanks(spark):
    folder = work_dir(spark, "kv")
    _write(folder, "kv.txt", ["10,ten", "9,nine", "100,"])
    df = read_key_value(spark, folder, "user_id", "name")
    assert [tuple(r) for r in df.orderBy("user_id").collect()] == [(9, "nine"), (10, "ten"), (100, None)]
    assert df.orderBy(F.desc("user_id")).first().user_id == 100


def test_loaded_log_is_a_catalog_table_later_jobs_read(spark):
    from ferrite.plans.request_log import load_request_log

    root = work_dir(spark, "load")
    _write(root + "/in/batch_id=0", "part-0.csv", LOG_LINES[:2])
    _write(root + "/in/batch_id=1", "part-1.csv", LOG_LINES[2:])
    loaded = load_request_log(spark, root + "/in", root + "/typed", table="request_log_typed_test")
    assert loaded.count() == 4
    assert spark.catalog.tableExists("request_log_typed_test")
    stats = {(r.method, r.endpoint): r.max_latency for r in log_ops.latency_stats(spark.table("request_log_typed_test")).collect()}
    assert stats[("GET", "/users")] == 87 and stats[("POST", "/users")] is None
    assert sorted(r.batch_id for r in loaded.collect()) == [0, 0, 1, 1]
    again = load_request_log(spark, root + "/in", root + "/typed", table="request_log_typed_test")
    assert again.count() == 4


def test_stream_batches_bounded_by_bytes(spark):
    from ferrite.sources import stream_files

    root = work_dir(spark, "bytes-per-trigger")
    for i in range(4):
        _write(root + "/in", f"part-{i}.txt", [f"line {i} " + "x" * 200])
    lines = stream_files(spark, root + "/in", "text", "value string", max_files_per_trigger=10, max_bytes_per_trigger=300)
    run = start_stream(lines, root + "/out", root + "/checkpoint", "files").wait(600)
    assert run.result(spark).count() == 4
    assert len([p for p in run.query.recentProgress if p["numInputRows"] > 0]) >= 2


def test_digits_before_a_line_break_are_not_a_number(spark):
    from ferrite.functions.numbers import digits_to_int

    df = spark.createDataFrame([("87",), ("87\r",), ("87\n",), (" 87",)], "v string")
    assert [r[0] for r in df.select(digits_to_int(df.v)).collect()] == [87, None, None, 87]


def test_text_lines_from_a_watched_folder(spark, tmp_path):
    from ferrite.sources import stream_lines

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("one\ntwo\n")
    lines = stream_lines(spark, path=str(tmp_path / "in"))
    query = lines.writeStream.format("memory").queryName("watched_lines").trigger(availableNow=True).start()
    query.awaitTermination(120)
    assert sorted(r.value for r in spark.table("watched_lines").collect()) == ["one", "two"]
