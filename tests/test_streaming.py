"""Streams over files arriving out of order, one file per micro-batch, against the batch answers.

Records, pages and requests are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from builders import addr, record, registry, tax, ts
from clinimap.operators import harvest
from clinimap.operators.registry import current_records
from clinimap.plans.refine_flow import history_from_registry
from clinimap.schemas import HARVEST_PAGES, REGISTRY_RECORD, SEARCH_REQUESTS, SILVER_COLUMNS
from clinimap.streaming.harvest_stream import page_records_stream
from clinimap.streaming.registry_stream import current_registry, silver_upsert
from clinimap.streaming.search_stream import hourly_counts, search_counts_stream


def _registry_chunks():
    newer = [record("1", last="New", addresses=[addr("1 Main St", suite="2")], extracted=ts(3)),
             record("2", addresses=[addr("2 Main St")], extracted=ts(2))]
    older = [record("1", last="Old", extracted=ts(1)), record("3", extracted=ts(1)),
             record("2", addresses=[addr("22 Old Rd")], extracted=ts(1))]
    late = [record("1", last="Mid", taxonomies=[tax(primary=False)], extracted=ts(2)), older[1]]
    return [newer, older, late]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_current_registry_stream_handles_late_rows_and_restarts(spark, scratch_dir):
    chunks = _registry_chunks()
    source = os.path.join(scratch_dir, "in")
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, REGISTRY_RECORD).coalesce(1).write.parquet(os.path.join(source, f"b{i}"))
    out = os.path.join(scratch_dir, "out")
    cols = [f.name for f in REGISTRY_RECORD.fields]
    expected = _rows(current_records(registry(spark, [r for c in chunks for r in c])), cols)
    got = current_registry(spark, os.path.join(source, "*"), out, max_files=1)
    assert _rows(got, cols) == expected
    again = current_registry(spark, os.path.join(source, "*"), out, max_files=1)
    assert _rows(again, cols) == expected


def test_silver_stream_equals_batch_replay(spark, scratch_dir):
    chunks = _registry_chunks()
    source = os.path.join(scratch_dir, "in")
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, REGISTRY_RECORD).coalesce(1).write.parquet(os.path.join(source, f"b{i}"))
    out = os.path.join(scratch_dir, "out")
    silver, quarantine = silver_upsert(spark, os.path.join(source, "*"), out, max_files=1)
    batch = history_from_registry(registry(spark, [r for c in chunks for r in c]))
    assert _rows(silver, SILVER_COLUMNS) == _rows(batch.silver(), SILVER_COLUMNS)
    assert quarantine.count() == batch.rejected.count()
    again, _ = silver_upsert(spark, os.path.join(source, "*"), out, max_files=1)
    assert _rows(again, SILVER_COLUMNS) == _rows(batch.silver(), SILVER_COLUMNS)


def test_harvest_stream_applies_a_late_error_page(spark, scratch_dir):
    t0 = dt.datetime(2024, 3, 1)
    rec = {"number": "1000000001", "taxonomies": [], "addresses": []}
    body = json.dumps({"results": [rec, rec]})

    def page(skip, status=200, text=body):
        return (1, 0, "MA", "Boston", skip, status, t0, text)

    chunks = [[page(0), page(400)], [page(200, 500, "oops")], [page(0), page(600)]]
    source = os.path.join(scratch_dir, "pages")
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, HARVEST_PAGES).coalesce(1).write.parquet(os.path.join(source, f"b{i}"))
    got = page_records_stream(spark, os.path.join(source, "*"), os.path.join(scratch_dir, "out"), max_files=1)
    everything = spark.createDataFrame([r for c in chunks for r in c], HARVEST_PAGES)
    cols = ["run_id", "shard_rank", "skip", "position", "number"]
    assert _rows(got, cols) == _rows(harvest.page_records(everything), cols)
    assert {r.skip for r in got.collect()} == {0}


def test_search_counts_stream_counts_copies_once(spark, scratch_dir):
    def req(rid, hour, q=None, lat=None, lon=None, channel="api"):
        return (rid, dt.datetime(2024, 4, 1, hour, 30), channel, q, lat, lon, None, None, None, None, None)

    chunks = [[req(1, 10, "x", 1.0, 2.0), req(2, 11)], [req(3, 10, "  "), req(1, 10, "x", 1.0, 2.0)],
              [req(4, 9, "y", channel="page")]]
    source = os.path.join(scratch_dir, "reqs")
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, SEARCH_REQUESTS).coalesce(1).write.parquet(os.path.join(source, f"b{i}"))
    got = search_counts_stream(spark, os.path.join(source, "*"), os.path.join(scratch_dir, "out"), max_files=1)
    everything = spark.createDataFrame([r for c in chunks for r in c], SEARCH_REQUESTS).dropDuplicates(["request_id"])
    cols = ["window_start", "channel", "requests", "with_origin", "with_text"]
    assert _rows(got, cols) == _rows(hourly_counts(everything), cols)
    by_hour = {(r.window_start.hour, r.channel): (r.requests, r.with_origin, r.with_text) for r in got.collect()}
    assert by_hour[(10, "api")] == (2, 1, 1)


def test_streams_resume_after_a_stop_without_loss_or_repeats(spark, scratch_dir):
    def req(rid, hour, q=None):
        return (rid, dt.datetime(2024, 4, 2, hour, 5), "api", q, None, None, None, None, None, None, None)

    chunks = [[req(1, 8, "a"), req(2, 8)], [req(3, 9, "b"), req(1, 8, "a")], [req(4, 9), req(5, 10, " ")]]
    source = os.path.join(scratch_dir, "reqs")
    out = os.path.join(scratch_dir, "out")
    spark.createDataFrame(chunks[0], SEARCH_REQUESTS).coalesce(1).write.parquet(os.path.join(source, "b0"))
    first = search_counts_stream(spark, os.path.join(source, "*"), out, max_files=1)
    assert {(r.window_start.hour, r.requests) for r in first.collect()} == {(8, 2)}
    # The query stopped here; more files land and it starts again from its checkpoint.
    for i, rows in enumerate(chunks[1:], start=1):
        spark.createDataFrame(rows, SEARCH_REQUESTS).coalesce(1).write.parquet(os.path.join(source, f"b{i}"))
    final = search_counts_stream(spark, os.path.join(source, "*"), out, max_files=1)
    everything = spark.createDataFrame([r for c in chunks for r in c], SEARCH_REQUESTS).dropDuplicates(["request_id"])
    cols = ["window_start", "channel", "requests", "with_origin", "with_text"]
    assert _rows(final, cols) == _rows(hourly_counts(everything), cols)

    reg_source = os.path.join(scratch_dir, "registry")
    reg_out = os.path.join(scratch_dir, "registry_out")
    reg_chunks = _registry_chunks()
    spark.createDataFrame(reg_chunks[0], REGISTRY_RECORD).coalesce(1).write.parquet(os.path.join(reg_source, "b0"))
    silver_upsert(spark, os.path.join(reg_source, "*"), reg_out, max_files=1)
    for i, rows in enumerate(reg_chunks[1:], start=1):
        spark.createDataFrame(rows, REGISTRY_RECORD).coalesce(1).write.parquet(os.path.join(reg_source, f"b{i}"))
    resumed, _ = silver_upsert(spark, os.path.join(reg_source, "*"), reg_out, max_files=1)
    batch = history_from_registry(registry(spark, [r for c in reg_chunks for r in c]))
    assert _rows(resumed, SILVER_COLUMNS) == _rows(batch.silver(), SILVER_COLUMNS)


def test_stream_queries_read_tables_of_several_files(spark, scratch_dir):
    import os

    from builders import record, registry
    from clinimap.plans.stream_queries import stream_current_registry

    rows = registry(spark, [record(str(n)) for n in range(20)])
    for name, parts in (("one", 1), ("many", 4)):
        root = os.path.join(scratch_dir, name)
        rows.repartition(parts).write.parquet(os.path.join(root, "registry_records.parquet"))
        assert stream_current_registry(spark, root).count() == 20


def test_silver_stream_lands_only_records_of_the_specialty(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "registry"), os.path.join(scratch_dir, "out")
    registry(spark, [record("1"), record("2", taxonomies=[tax("207Q00000X")])]).write.parquet(source)
    found, _ = silver_upsert(spark, source, out)
    assert [r.npi for r in found.collect()] == ["1"]
    assert [r.number for r in spark.read.parquet(f"{out}/landing/rows").collect()] == ["1"]
