"""Extract landing report, record changes and cohort moves over a file whose row order is known.

Records are made up for the tests.
"""

from __future__ import annotations

import os

from builders import addr, record, registry, tax, ts
from clinimap.operators.registry import (
    cohort_changes_by_extract,
    cohort_periods,
    extract_delivery_report,
    registry_number_checks,
    registry_record_changes,
)
from clinimap.plans.refine_flow import history_from_registry
from clinimap.schemas import REGISTRY_RECORD


def test_delivery_report_counts_late_and_repeated_rows(spark, scratch_dir):
    rows = [record("1", extracted=ts(1)), record("2", extracted=ts(1)),
            record("1", extracted=ts(2)), record("3", extracted=ts(1)),  # late: after a row of extract 2
            record("3", extracted=ts(1)),  # a repeated copy, also late
            record("4", extracted=ts(3)), record("2", extracted=ts(2))]  # late: after a row of extract 3
    path = os.path.join(scratch_dir, "registry_records.parquet")
    spark.createDataFrame(rows, REGISTRY_RECORD).coalesce(1).write.parquet(path)
    stored = spark.read.schema(REGISTRY_RECORD).parquet(path)
    report = {r.extracted_at: (r.rows, r.providers, r.repeated_rows, r.late_rows)
              for r in extract_delivery_report(stored).collect()}
    assert report == {ts(1): (4, 3, 1, 2), ts(2): (2, 2, 0, 1), ts(3): (1, 1, 0, 0)}


def test_record_changes_and_number_checks(spark):
    rows = [record("1", extracted=ts(1)), record("1", extracted=ts(1)),
            record("1", last="Other", extracted=ts(2)),
            record("1", last="Other", addresses=[addr("9 Elm St")], extracted=ts(3)),
            record("1", last="Other", addresses=[addr("9 Elm St")], kind="NPI-2", extracted=ts(4)),
            record("12345678901", extracted=ts(1)), record(" 123456789", extracted=ts(1)),
            record("12345X7890", extracted=ts(1))]
    reg = registry(spark, rows)
    changes = {r.extracted_at: (r.names_changed, r.taxonomies_changed, r.addresses_changed, r.type_changed)
               for r in registry_record_changes(reg).filter("number = '1'").collect()}
    assert changes == {ts(2): (True, False, False, False), ts(3): (False, False, True, False),
                       ts(4): (False, False, False, True)}
    checks = sorted((r.number, r.reason) for r in registry_number_checks(reg).collect())
    assert checks == [(" 123456789", "characters"), *[("1", "length")] * 4, ("12345678901", "length"),
                      ("12345X7890", "characters")]


def test_cohort_moves(spark):
    rows = [record("1", extracted=ts(1)), record("2", extracted=ts(1)),
            record("1", taxonomies=[tax(primary=False)], extracted=ts(2)), record("2", extracted=ts(2)),
            record("1", extracted=ts(3)), record("3", taxonomies=[], extracted=ts(3))]
    got = {r.extracted_at: (r.entered, r.left, r.in_cohort) for r in cohort_changes_by_extract(registry(spark, rows)).collect()}
    assert got == {ts(1): (2, 0, 2), ts(2): (0, 1, 1), ts(3): (1, 0, 2)}


def test_select_by_shards_matches_state_and_city_of_one_address(spark):
    from clinimap.operators.audit import select_by_shards
    from clinimap.schemas import HARVEST_SHARDS

    shards = spark.createDataFrame([(0, "MA", "Boston"), (1, "MA", "Worcester"), (2, "RI", None)], HARVEST_SHARDS)
    rows = [
        record("1", addresses=[addr(city=" boston ", state="ma ", purpose="MAILING")]),     # any purpose, trimmed
        record("2", addresses=[addr(city="Boston", state="RI"), addr(city="Worcester", state="CT")]),  # no pair
        record("3", addresses=[addr(city="Providence", state="RI"), addr(city="Worcester", state="MA")]),
        record("4", kind="NPI-2"),                                                           # organization
        record("5", taxonomies=[tax(code="X", desc="Vascular NEUROLOGY", primary=False)]),  # description match
        record("6", taxonomies=[tax(code="X", desc="Psychiatry")]),
    ]
    got = sorted((r.shard_rank, r.number) for r in select_by_shards(registry(spark, rows), shards).collect())
    assert got == [(0, "1"), (0, "5"), (1, "3"), (2, "2"), (2, "3")]


def test_approximate_queries_stay_within_their_bounds(spark, data_dir):
    import math
    import os

    from pyspark.sql import functions as F

    from clinimap.functions.geo import haversine_miles
    from clinimap.plans import staging_queries as stq
    from clinimap.plans.staging_flow import staged

    root = os.path.join(data_dir, "sf0.01")
    s = staged(spark, root)
    exact = {(r.state, r.city): r.n for r in s.addresses.filter("address_purpose = 'LOCATION'")
             .groupBy("state", "city").agg(F.countDistinct("number").alias("n")).collect()}
    approx = {(r.state, r.city): r.providers for r in stq.approx_providers_per_city(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= max(0.05 * n, 2) for k, n in exact.items())

    distances = sorted(r[0] for r in s.directory().select(
        haversine_miles(F.lit(42.362), F.lit(-71.069), "lat", "lon").alias("d")).filter("d IS NOT NULL").collect())
    row = stq.approx_distance_percentiles(spark, root).first()
    n = len(distances)
    assert row.rows == n
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, d in enumerate(distances) if d == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_cohort_periods_end_with_any_next_record_after_one_shuffle(spark):
    left = record("1", taxonomies=[tax("207Q00000X")], extracted=ts(3))
    rows = [record("1", extracted=ts(1)), record("1", extracted=ts(1)), left, record("1", extracted=ts(5)), record("2", extracted=ts(2))]
    periods = cohort_periods(registry(spark, rows))
    assert sorted((r.number, r.extracted_at, r.valid_to) for r in periods.collect()) == [("1", ts(1), ts(3)), ("1", ts(5), None), ("2", ts(2), None)]
    plan = registry(spark, rows).transform(cohort_periods)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_history_drops_other_specialties_before_it_looks_for_copies(spark):
    plan = history_from_registry(registry(spark, [record("1"), record("1")])).flagged._jdf.queryExecution().optimizedPlan().toString()
    # Plans are printed from the result down to the input.
    assert plan.rindex("Filter (coalesce(exists(taxonomies") > plan.rindex("Aggregate [number")
