"""Readers and writers (round trips) and column functions on small frames."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions import json as J
from quarry.functions import parse as P
from quarry.functions import text as X
from quarry.operators import relational as R
from quarry.session import new_workspace
from quarry.sources import files as S
from quarry.sources import tables as T


@pytest.fixture()
def ws(spark):
    return new_workspace(spark, "t_io")


def _write(path, text, gz=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    with (gzip.open(path, "wb") if gz else open(path, "wb")) as f:
        f.write(data)


def test_csv_readers(spark, ws):
    _write(f"{ws}/a/v.csv", 'id,name\n1,"Acme, Inc"\n2,Plain\n')
    df = S.read_csv_typed(spark, f"{ws}/a", "id int, name string")
    assert sorted(tuple(r) for r in df.collect()) == [(1, "Acme, Inc"), (2, "Plain")]
    _write(f"{ws}/b/v.csv", "id,name\n1,Acme\\, Inc\n2,Plain\n")
    esc = S.read_csv_escaped(spark, f"{ws}/b", ["id", "name"])
    assert sorted(tuple(r) for r in esc.collect()) == [("1", "Acme, Inc"), ("2", "Plain")]
    _write(f"{ws}/b/w.csv", 'key,label\n3,"Both\\, \n')
    esc = S.read_csv_escaped(spark, f"{ws}/b", ["id", "name"])
    assert sorted(tuple(r) for r in esc.collect()) == [("1", "Acme, Inc"), ("2", "Plain"), ("3", '"Both, ')]
    _write(f"{ws}/c/v.csv", "7,11,3,2,1:30.000,90000\n7,11,4,1,1:29.000,89000\n")
    pos = S.read_csv_positional(spark, f"{ws}/c", {1: ("race_id", "bigint"), 3: ("lap", "int"), 6: ("ms", "int")})
    assert sorted(tuple(r) for r in pos.collect()) == [(7, 3, 90000), (7, 4, 89000)]
    _write(f"{ws}/d/v.tsv.gz", "k\tv\na\t1\nb\t2\n", gz=True)
    tsv = S.read_delimited(spark, f"{ws}/d", "k string, v int", sep="\t")
    assert sorted(tuple(r) for r in tsv.collect()) == [("a", 1), ("b", 2)]


def test_json_readers(spark, ws):
    # made-up driver and pit-stop rows for the test
    _write(f"{ws}/j/d.json", '{"driverId": 1, "name": {"forename": "Zoë", "surname": "Ann"}, "number": "\\\\N"}\n'
                             '{"driverId": "x", "name": null}\n')
    df = S.read_json_lines(spark, f"{ws}/j", "driverId int, name struct<forename:string,surname:string>, "
                                               "number string")
    rows = sorted(df.collect(), key=lambda r: str(r.driverId))
    assert rows[0].driverId == 1 and rows[0].name.forename == "Zoë" and rows[1].driverId is None
    _write(f"{ws}/m/p.json", '[{"raceId": 1, "stop": 1, "duration": "22.1"},\n {"raceId": 1, "stop": 2, '
                             '"duration": 23.5}]')
    m = S.read_json_multiline(spark, f"{ws}/m", "raceId int, stop int, duration string")
    assert sorted(r.stop for r in m.collect()) == [1, 2]


def test_rejects(spark, ws):
    _write(f"{ws}/r/v.csv", "a,b\n1,2\nx,3\n4,5\n")
    schema = StructType.fromDDL("a int, b int")
    good = S.read_with_rejects(spark, f"{ws}/r", schema, f"{ws}/rej", max_rejects=1)
    assert sorted(tuple(r) for r in good.collect()) == [(1, 2), (4, 5)]
    assert spark.read.text(f"{ws}/rej").count() == 1
    with pytest.raises(ValueError):
        S.read_with_rejects(spark, f"{ws}/r", schema, f"{ws}/rej2", max_rejects=0)


def test_partitioned_read_keeps_text_labels(spark, ws):
    df = spark.createDataFrame([(1, "2020", "01"), (2, "2020", "02")], "v int, year string, month string")
    df.write.partitionBy("year", "month").parquet(f"{ws}/p")
    back = S.read_partitioned(spark, f"{ws}/p", "v int, year string, month string", where="month = '01'")
    assert [tuple(r) for r in back.collect()] == [(1, "2020", "01")]
    meta = S.with_file_metadata(back)
    assert meta.first().file_path.endswith(".parquet")


def test_sinks_round_trip(spark, ws):
    df = spark.createDataFrame([(1, "a", dt.datetime(2020, 1, 1, 1, 2, 3, 456789), None)],
                               "id int, s string, ts timestamp_ntz, n double")
    out = T.transcode_parquet(spark, _parquet(df, f"{ws}/src"), f"{ws}/dst", "gzip")
    assert [tuple(r) for r in out.collect()] == [tuple(r) for r in df.collect()]
    assert all(f.endswith(".gz.parquet") for f in os.listdir(f"{ws}/dst") if f.endswith("parquet"))
    T.write_delimited(df.select("id", "s"), f"{ws}/csv", sep="|", quote_all=True)
    text = "".join(open(os.path.join(f"{ws}/csv", f)).read() for f in os.listdir(f"{ws}/csv") if f.endswith(".csv"))
    assert '"1"|"a"' in text
    T.create_layer(spark, "t_layer", f"{ws}/layer")
    got = T.materialize({"t1": df}, f"{ws}/layer", database="t_layer")
    assert spark.table("t_layer.t1").count() == 1 and got["t1"].count() == 1


def _parquet(df, path):
    df.write.parquet(path)
    return path


def test_dynamic_overwrite_keeps_other_partitions(spark, ws):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "v int, p string")
    T.overwrite_partitions(a, f"{ws}/t", ["p"])
    T.overwrite_partitions(spark.createDataFrame([(3, "x")], "v int, p string"), f"{ws}/t", ["p"])
    assert sorted(tuple(r) for r in spark.read.parquet(f"{ws}/t").collect()) == [(2, "y"), (3, "x")]


def test_upsert_reads_only_the_touched_folders(spark, ws):
    rows = lambda *r: spark.createDataFrame(list(r), "k int, p int, v string")
    upsert = lambda df: T.upsert(df, f"{ws}/u", ["k", "p"], ["p"], f"{ws}/stage")
    upsert(rows((1, 1, "a"), (2, 1, "b"), (3, 3, "c")))
    os.makedirs(f"{ws}/u/p=2")
    with open(f"{ws}/u/p=2/part.parquet", "w") as f:
        f.write("not a Parquet file")  # damaged on purpose: reading this folder fails
    upsert(rows((1, 1, "new"), (4, 3, "d"), (5, 4, "e")))
    got = spark.read.parquet(*[f"{ws}/u/p={p}" for p in (1, 3, 4)]).collect()
    assert sorted(tuple(r) for r in got) == [(1, "new"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]


def test_upsert_takes_whole_folders_without_a_join(spark, ws, monkeypatch):
    rows = lambda *r: spark.createDataFrame(list(r), "k int, p int, v string")
    T.upsert(rows((1, 1, "a"), (2, 1, "b"), (3, 3, "c"), (4, None, "d")), f"{ws}/w", ["k", "p"], ["p"], f"{ws}/stage", validate=False)
    merge, plans = T.merge_frames, []
    monkeypatch.setattr(T, "merge_frames", lambda target, *a: plans.append(target._jdf.queryExecution().toString()) or merge(target, *a))
    T.upsert(rows((1, 1, "new"), (5, 9, "e")), f"{ws}/w", ["k", "p"], ["p"], f"{ws}/stage")
    T.upsert(rows((2, 1, "newer")), f"{ws}/w", ["k", "p"], ["p"], f"{ws}/stage", touched=[1, None])
    assert len(plans) == 2 and not any("Join" in p for p in plans)
    assert sorted(map(repr, map(tuple, spark.read.parquet(f"{ws}/w").select("k", "p", "v").collect()))) == [
        "(1, 1, 'new')", "(2, 1, 'newer')", "(3, 3, 'c')", "(4, None, 'd')", "(5, 9, 'e')"]


def test_upsert_rejects_bad_batches(spark, ws):
    dup = spark.createDataFrame([(1, 1, "a"), (1, 1, "b")], "k int, p int, v string")
    with pytest.raises(ValueError):
        T.upsert(dup, f"{ws}/u", ["k", "p"], ["p"], f"{ws}/stage")
    with pytest.raises(ValueError):
        T.upsert(dup, f"{ws}/u", ["k"], ["p"], f"{ws}/stage")


def test_first_by_orders_and_nulls(spark):
    df = spark.createDataFrame([("a", 1, "z"), ("a", 3, None), ("a", 3, "b"), ("b", None, "q"), ("b", 2, "r")],
                               "k string, v int, t string")
    got = {r.k: (r.v, r.t) for r in T.first_by(df, ["k"], [("v", True), ("t", False)]).collect()}
    assert got == {"a": (3, "b"), "b": (2, "r")}
    got = {r.k: (r.v, r.t) for r in T.first_by(df, ["k"], [("t", True)]).collect()}
    assert got == {"a": (1, "z"), "b": (2, "r")}


def test_text_and_parse_functions(spark):
    df = spark.createDataFrame([("$1,250.00", " 95% ", "t", "12.3 p", "['email', \"work_email\"]", "a b c")],
                               "m string, p string, f string, d string, l string, w string")
    r = df.select(P.parse_money("m").alias("m"), P.parse_percent("p").alias("p"), P.parse_flag("f").alias("f"),
                  P.parse_flagged_decimal("d").alias("d"), X.parse_list("l").alias("l"),
                  X.has_token("w", "b").alias("w"), X.split_field(F.lit("PC_Y15-24,DE"), ",", 1).alias("s"),
                  X.extract(F.lit("abc"), r"(\d+)").alias("e"), X.normalise_name(F.lit("Entire home/apt")).alias("n"),
                  P.recode(F.lit("x"), {"x": 1}).alias("r"), P.recode(F.lit("y"), {"x": 1}).alias("r2")).first()
    assert (r.m, r.p, r.f, float(r.d), r.l, r.w, r.s, r.e, r.n, r.r, r.r2) == (
        1250.0, 95.0, 1, 12.3, ["email", "work_email"], True, "DE", None, "entire_home_apt", 1, None)


def test_json_functions(spark):
    df = spark.createDataFrame([('{"payment_type": 1, "d": [{"sub_type": 1, "value": "Card"}]}',),
                                ('{"payment_type": 2, "d": []}',)], "j string")
    vals = [r[0] for r in df.select(J.json_value("j", "$.payment_type", "smallint")).collect()]
    assert vals == [1, 2]
    other = df.select(J.json_value("j", "$.d"), J.json_value("j", "$.d[0]"), J.json_value("j", "$.d[0].value"), J.json_value("j", "$.none"))
    assert [tuple(r) for r in other.collect()] == [(None, None, "Card", None), (None,) * 4]
    rows = J.json_explode(df.select(F.get_json_object("j", "$.d").alias("d")), "d", "sub_type smallint, value string")
    assert [tuple(r) for r in rows.collect()] == [(1, "Card")]
    cols = J.json_to_columns(df, "j", "payment_type int", {"payment_type": "code"})
    assert sorted(r.code for r in cols.collect()) == [1, 2]


def test_relational_helpers(spark):
    left = spark.createDataFrame([(1, None), (2, 5), (2, 5)], "a int, b int")
    right = spark.createDataFrame([(1, None), (3, 1)], "a int, b int")
    got = sorted((r.a, r.b, r.side) for r in R.outer_join_indicator(left, right, ["a", "b"]).collect())
    assert got == [(1, None, "both"), (2, 5, "left_only"), (3, 1, "right_only")]
    m = R.crosstab_long(spark.createDataFrame([("r1", "x"), ("r1", "x"), ("r2", "y")], "r string, c string"), "r", "c")
    assert sorted(tuple(x) for x in m.collect()) == [("r1", "x", 2, 2), ("r1", "y", 0, 2), ("r2", "x", 0, 1),
                                                      ("r2", "y", 1, 1)]
    vc = R.value_counts(spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string"), "v")
    assert sorted(tuple(x) for x in vc.collect()) == [("a", 2, 50.0, 1), ("b", 1, 25.0, 2)]
    sides = spark.createDataFrame([(1, "home", "AAA"), (1, "away", "BBB"), (2, "home", "CCC")],
                                  "m int, side string, abbr string")
    assert [r.pair for r in R.pair_sides(sides, "m", "side", "abbr").collect()] == ["AAA - BBB"]
    stamped = R.with_audit_columns(left, source="feed", file_date="2021-03-21", now=dt.datetime(2024, 1, 1))
    assert stamped.select("data_source", "file_date").distinct().count() == 1
    dim = R.build_dimension(spark.createDataFrame([("b",), ("a",), ("b",)], "t string"), "t", "id", ["A", "B"])
    assert sorted(tuple(x) for x in dim.collect()) == [("a", 1, "A"), ("b", 2, "B")]


def test_json_string_list_items(spark):
    # made-up amenity lists for the test: escapes, tabs, no-break spaces, empty items, junk
    df = spark.createDataFrame([('["Wifi", " \\u2013 Dash\\t", "\\u00a0Kitchen ", "", "wifi"]',), ("not json",), (None,)],
                               "a string")
    got = [r.i for r in df.select(X.json_string_list("a").alias("i")).collect()]
    assert got == [["Wifi", "– Dash", "Kitchen", "wifi"], [], []]


def test_time_of_day_counts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 30),), (dt.datetime(2024, 1, 2, 0, 29),),
                                (dt.datetime(2024, 1, 1, 2, 0),), (None,)], "ts timestamp_ntz")
    got = [tuple(r) for r in R.time_of_day_counts(df, "ts").orderBy("bucket_start").collect()]
    assert got == [("00:00", 1), ("00:30", 1), ("01:00", 0), ("01:30", 0), ("02:00", 1)]
    R.register_view("SELECT 1 AS one", "t_one_view", spark=spark)
    assert spark.table("t_one_view").first().one == 1


def test_workspace_under_the_checkpoint_folder(spark):
    from quarry.session import CHECKPOINT_KEY, shared_root
    root = shared_root(spark)
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        assert root == configured.rstrip("/")
    a, b = new_workspace(spark, "t_ws"), new_workspace(spark, "t_ws")
    assert a.startswith(root) and b.startswith(root) and a != b
    assert spark.sparkContext.getCheckpointDir() is not None


def test_versioned_merge_is_order_free(spark):
    schema = "k int, v string, file_date string"
    target = spark.createDataFrame([(1, "old", "2021-01-01"), (2, "keep", "2021-01-01")], schema)
    late = spark.createDataFrame([(1, "new", "2021-03-01")], schema)
    early = spark.createDataFrame([(1, "mid", "2021-02-01"), (3, "ins", "2021-02-01")], schema)
    a = T.merge_frames(T.merge_frames(target, early, ["k"], "file_date"), late, ["k"], "file_date")
    b = T.merge_frames(T.merge_frames(target, late, ["k"], "file_date"), early, ["k"], "file_date")
    rows = sorted(tuple(r) for r in a.collect())
    assert rows == sorted(tuple(r) for r in b.collect())
    assert rows == [(1, "new", "2021-03-01"), (2, "keep", "2021-01-01"), (3, "ins", "2021-02-01")]
    plain = T.merge_frames(target, early, ["k"])
    assert sorted(tuple(r) for r in plain.collect())[0] == (1, "mid", "2021-02-01")
