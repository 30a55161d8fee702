"""Harvest stop rules and extracts, JSON array files, export payloads and the search page replay.

Page bodies, exports and requests below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from builders import  registry
from pyspark.sql import functions as F
from pyspark.sql import types as T
from clinimap.operators import harvest
from clinimap.schemas import DIRECTORY_EXPORTS, HARVEST_PAGES, HARVEST_RECORD, HARVEST_SHARDS, SEARCH_REQUESTS
from clinimap.sources.json_arrays import read_json_arrays, scan_json_nested, write_json_arrays

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def rec(number, primary=True, code="2084N0400X"):
    return {"number": number, "enumeration_type": "NPI-1", "basic": {"first_name": "A", "last_name": "B"},
            "taxonomies": [{"code": code, "desc": "Neurology", "primary": primary}],
            "addresses": [{"address_1": "1 Main St", "city": "Boston", "state": "MA", "postal_code": "02114",
                           "address_purpose": "LOCATION"}]}


def page(run, shard, skip, records=None, status=200, body=None):
    if body is None:
        body = json.dumps({"result_count": len(records or []), "results": records or []})
    return (run, shard, "MA", "Boston", skip, status, T0, body)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, HARVEST_PAGES)


def test_stop_rules(spark):
    full = [rec(f"{i:010d}") for i in range(3)]
    rows = [
        page(1, 0, 0, full), page(1, 0, 200, full[:1]), page(1, 0, 400, full), page(1, 0, 600, status=500,
                                                                                  body='{"error": "x"}'),
        page(1, 0, 800, full),
        page(1, 1, 0, full), page(1, 1, 200, []), page(1, 1, 400, full),
        page(1, 2, 0, full), page(1, 2, 200, body='{"results": [{"number": 1}'),
        *[page(1, 3, s, full) for s in range(0, 1400, 200)],
        page(1, 0, 0, full),  # a copy
    ]
    df = pages_df(spark, rows)
    report = {r.shard_rank: r for r in harvest.stop_report(df).collect()}
    assert (report[0].stop, report[0].stop_skip, report[0].kept_pages, report[0].kept_records) == ("error", 600, 3, 7)
    assert (report[1].stop, report[1].stop_skip, report[1].kept_pages) == ("empty", 200, 1)
    assert (report[2].stop, report[2].stop_skip) == ("invalid", 200)
    assert (report[3].stop, report[3].kept_pages, report[3].pages) == ("cap", 6, 7)
    records = harvest.page_records(df)
    assert records.filter("shard_rank = 3").count() == 18
    assert records.filter("shard_rank = 0").count() == 7


def test_numbers_given_as_json_numbers_keep_their_digits(spark):
    body = json.dumps({"results": [{"number": 1234567890}, {"number": "0123456789"}]})
    got = sorted(r.number for r in harvest.page_records(pages_df(spark, [page(1, 0, 0, body=body)])).collect())
    assert got == ["0123456789", "1234567890"]


def test_shard_counts_report_zero_and_extracts_dedupe(spark):
    shards = spark.createDataFrame([(0, "MA", "Boston"), (1, "MA", "Worcester"), (2, "RI", None)], HARVEST_SHARDS)
    a, b = rec("1000000001"), rec("1000000002", primary=None)
    rows = [page(7, 0, 0, [a, b]), page(7, 1, 0, [a]),
            (7, 2, "RI", None, 0, 200, T0, json.dumps({"results": [a, a]}))]
    df = pages_df(spark, rows)
    counts = {r.shard_rank: (r.records, r.cohort_records) for r in harvest.shard_counts(df, shards).collect()}
    assert counts == {0: (2, 1), 1: (1, 1), 2: (2, 2)}
    extracts = harvest.raw_extracts(harvest.page_records(df), shards).collect()
    ma = [r for r in extracts if r.extract_state == "MA"]
    ri = [r for r in extracts if r.extract_state == "RI"]
    assert [(r.number, r.shard_rank) for r in ma] == [("1000000001", 0)]
    assert len(ri) == 2


def test_json_array_round_trip_with_empty_group(spark, scratch_dir):
    schema = "g string, n long, s string"
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, None), ("b", 3, "z")], schema)
    groups = spark.createDataFrame([("a",), ("b",), ("c",)], "g string")
    path = os.path.join(scratch_dir, "arrays")
    write_json_arrays(df, path, by=["g"], order=["n"], groups=groups)
    files = sorted(os.listdir(path))
    assert files[-3:] == ["g=a", "g=b", "g=c"]
    text = "".join(open(os.path.join(path, "g=c", f)).read() for f in os.listdir(os.path.join(path, "g=c"))
                   if f.endswith(".txt"))
    assert json.loads(text) == []
    back = read_json_arrays(spark, path, T.StructType([T.StructField("n", T.LongType()),
                                                       T.StructField("s", T.StringType())]))
    assert sorted((r.g, r.n, r.s) for r in back.collect()) == [("a", 1, "x"), ("a", 2, None), ("b", 3, "z")]


def test_json_array_of_a_large_group_keeps_its_order(spark, scratch_dir):
    rows = spark.range(5000).select(F.when(F.col("id") % 50 == 0, "b").otherwise("a").alias("g"), (5000 - F.col("id")).alias("n"))
    path = os.path.join(scratch_dir, "arrays")
    write_json_arrays(rows.repartition(7), path, by=["g"], order=["n"])
    for g, count in (("a", 4900), ("b", 100)):
        files = [f for f in os.listdir(os.path.join(path, f"g={g}")) if f.endswith(".txt")]
        found = json.loads(open(os.path.join(path, f"g={g}", files[0])).read())
        assert len(files) == 1 and len(found) == count and [r["n"] for r in found] == sorted(r["n"] for r in found)


def test_indented_arrays_are_read_in_parts(spark, scratch_dir):
    rows = [{"n": i, "s": ["a],", "{", "  {\n  {", None, "é"][i % 5], "deep": [{"x": i}, {"x": None}] if i % 3 else []} for i in range(3000)]
    for name, held in (("many", rows), ("one", rows[:1]), ("none", [])):
        with open(os.path.join(scratch_dir, f"{name}.json"), "w", encoding="utf-8") as file:
            json.dump(held, file, indent=2)
    schema = T.StructType.fromDDL("n long, s string, deep array<struct<x: long>>")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        many = scan_json_nested(spark, os.path.join(scratch_dir, "many.json"), schema, indent=2)
        assert many.rdd.getNumPartitions() > 5
        assert [r.asDict(recursive=True) for r in many.orderBy("n").collect()] == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    every = scan_json_nested(spark, [os.path.join(scratch_dir, f"{name}.json") for name in ("many", "one", "none")], schema, indent=2)
    assert every.count() == 3001
    assert scan_json_nested(spark, os.path.join(scratch_dir, "many.json"), schema).count() == 3000


def exports_df(spark, bodies):
    return spark.createDataFrame([(i, T0, "api", b) for i, b in enumerate(bodies)], DIRECTORY_EXPORTS)


def _requests(spark, rows):
    full = [(rid, T0, "page", q, lat, lon, None, None, None, mm, eid) for rid, q, lat, lon, mm, eid in rows]
    return spark.createDataFrame(full, SEARCH_REQUESTS)


def test_record_schema_is_the_harvest_shape():
    assert [f.name for f in HARVEST_RECORD.fields] == ["number", "enumeration_type", "basic", "taxonomies",
                                                        "addresses"]


def test_harvest_coverage_gap_laws(spark, data_dir):
    from clinimap.plans.harvest_queries import harvest_coverage_gap

    rows = harvest_coverage_gap(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert rows and len({(r.run_id, r.shard_rank) for r in rows}) == len(rows)
    for r in rows:
        assert r.expected - r.missing == r.harvested - r.unexpected
        assert min(r.expected, r.harvested, r.missing, r.unexpected) >= 0


def test_directory_payloads_round_trip_the_directory(spark, data_dir):
    from collections import Counter

    from clinimap.plans import directory_queries as dq

    root = os.path.join(data_dir, "sf0.001")
    back = dq.export_directory_payloads(spark, root).select("state", "name", "addr1", "city", "zip", "lat", "lon")
    direct = dq.directory(spark, root).select("state", "name", "addr1", "city", "zip", "lat", "lon")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, direct.collect()))


def test_staging_load_commits_versions_with_definitions(spark, data_dir, scratch_dir):
    from clinimap.plans.layers import Layers, staging_load

    layers = Layers(spark, os.path.join(scratch_dir, "layers"))
    root = os.path.join(data_dir, "sf0.001")
    first_tax, first_addr = staging_load(spark, root, layers)
    second_tax, _ = staging_load(spark, root, layers)
    table = layers.table("stg/taxonomy")
    assert table.versions() == ["0000000001", "0000000002"]
    assert sorted(map(tuple, first_tax.collect()), key=repr) == sorted(map(tuple, second_tax.collect()), key=repr)
    assert os.path.exists(os.path.join(scratch_dir, "layers", "stg", "taxonomy", "_definition.json"))
    copy = spark.read.json(layers.json_copy_path("stg/address", "0000000001"))
    assert copy.count() == first_addr.count()
