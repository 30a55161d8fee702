"""Cohort selection, staging, the directory and its orderings, on hand-built rows."""

from __future__ import annotations
from pyspark.sql import functions as F

from builders import addr, record, registry, tax, ts
from clinimap.operators import directory as d
from clinimap.operators.registry import current_records, filter_primary_specialty
from clinimap.operators.staging import stage_addresses, stage_taxonomies


def test_cohort_needs_code_and_flag_on_one_element(spark):
    rows = [
        record("1", taxonomies=[tax(primary=False), tax(code="X", primary=True)]),
        record("2", taxonomies=[tax(primary=None)]),
        record("3", taxonomies=[]),
        record("4", taxonomies=None),
        record("5", taxonomies=[tax(code="2084n0400x")]),
        record("6", taxonomies=[tax(code="Y", primary=False), tax()]),
    ]
    kept = filter_primary_specialty(registry(spark, rows)).select("number").collect()
    assert [r[0] for r in kept] == ["6"]


def test_current_record_is_latest_extract(spark):
    rows = [record("1", last="Old", extracted=ts(1)), record("1", last="New", extracted=ts(3)),
            record("1", last="Mid", extracted=ts(2)), record(" 1", last="Spaced", extracted=ts(1))]
    cur = {r["number"]: r["basic"]["last_name"] for r in current_records(registry(spark, rows)).collect()}
    assert cur == {"1": "New", " 1": "Spaced"}


def test_staging_survivors_and_empty_arrays(spark):
    rows = [
        record("1", taxonomies=[tax(), tax(), tax(primary=False)],
               addresses=[addr("12 Main St", suite="Ste 1"), addr("12 Main St", suite="Ste 2"),
                          addr("12 Main St", purpose=" location "), addr(None, purpose="MAILING")]),
        record("2", addresses=[]),
        record("3", addresses=None),
    ]
    cohort = registry(spark, rows)
    t = stage_taxonomies(cohort).collect()
    assert sorted((r.number, r.is_primary) for r in t) == [("1", False), ("1", True), ("2", True), ("3", True)]
    a = stage_addresses(cohort).orderBy("address_purpose", "address_2").collect()
    assert [(r.address_1, r.address_2, r.address_purpose) for r in a] == [
        ("12 Main St", "Ste 1", "LOCATION"), (None, None, "MAILING")]


def test_directory_collapses_namesakes(spark):
    rows = [record("1", first="Ana", last="Doe"), record("2", first="Ana", last="Doe"),
            record("3", first=None, last="Roe ", addresses=[addr(state="RI", city="Providence")]),
            record("4", addresses=[addr(state="NY")]), record("5", addresses=[addr(purpose="MAILING")])]
    cohort = registry(spark, rows)
    directory = d.build_directory(stage_taxonomies(cohort), stage_addresses(cohort))
    names = sorted(r["name"] for r in directory.collect())
    assert names == ["Ana Doe", "Roe"]
    collisions = d.namesake_collisions(stage_taxonomies(cohort), stage_addresses(cohort)).collect()
    assert [(r["first_name"], r["numbers"]) for r in collisions] == [("Ana", 2)]


def _directory(spark, rows):
    schema = "first_name string, last_name string, name string, addr1 string, city string, state string, " \
             "zip string, lat double, lon double"
    return spark.createDataFrame(rows, schema)


def test_text_search_laws(spark):
    df = _directory(spark, [("A", "B", "A B", "1 Main St", "Boston", "MA", "02114", 42.3, -71.0),
                            ("C", "D", "C D", "50% Rd", "Quincy", "MA", "02169", 42.2, -71.0),
                            ("E", "F", "E F", "2 Elm", "Worcester", "MA", "01655", 42.2, -71.8)])
    assert d.search_text(df, "  BOSTON ma ").count() == 1
    assert d.search_text(df, "%").count() == 1
    assert d.search_text(df, "_").count() == 0
    assert d.search_text(df, "b  1 main").count() == 1
    assert d.search_text(df, "   ").count() == 3


def test_radius_drops_unlocated_and_ranks(spark):
    df = _directory(spark, [("A", "A", "A A", "x", "c", "MA", "1", None, None),
                            ("B", "B", "B B", "x", "c", "MA", "1", 42.362 + 60 / 69.09, -71.069),
                            ("C", "C", "C C", "x", "c", "MA", "1", 42.362 + 10 / 69.09, -71.069),
                            ("D", "D", "D D", "x", "c", "MA", "1", float("nan"), -71.069)])
    near = d.nearest_within_radius(df, 42.362, -71.069, 50.0).collect()
    assert [(r["rank"], r["first_name"]) for r in near] == [(1, "C")]
    ranked = d.rank_near_first(df, 42.362, -71.069, 50.0).orderBy("rank").collect()
    assert [r["first_name"] for r in ranked] == ["C", "A", "B", "D"]
    assert [r["within_radius"] for r in ranked] == [True, False, False, False]
    assert ranked[2]["distance_miles"] > 50
    unbounded = d.rank_near_first(df, 42.362, -71.069, 0).orderBy("rank").collect()
    assert [r["first_name"] for r in unbounded] == ["C", "B", "A", "D"]


def test_city_order_is_locale_aware(spark):
    df = _directory(spark, [("x", "x", "x", "1", "B", "MA", "1", None, None),
                            ("y", "y", "y", "1", "a", "MA", "1", None, None),
                            ("z", "z", "z", "1", "A", "MA", "1", None, None),
                            ("w", "w", "w", "1", None, "MA", "1", None, None)])
    ranked = d.sort_by_city_name(df).orderBy("rank").collect()
    assert [r["city"] for r in ranked] == [None, "a", "A", "B"]


def test_pages_concatenate_to_full_order(spark):
    rows = [(f"F{i % 7}", f"L{i}", f"N{i % 13}", f"{i} St", "Boston", "MA", "02114", 42.0 + i / 1000, -71.0)
            for i in range(57)]
    df = _directory(spark, rows)
    full = [r["position"] for r in d.paginate_directory(df, 1000, 0).orderBy("position").collect()]
    pages = []
    for offset in range(0, 60, 10):
        pages += d.paginate_directory(df, 10, offset).orderBy("position").collect()
    assert [r["position"] for r in pages] == full == list(range(1, 58))
    assert d.paginate_directory(df, 10, 100).count() == 0
    assert d.paginate_directory(df, 0, 0).count() == 0
    assert d.paginate_directory(df, 10, -5).count() == 0


def test_repartitioning_does_not_change_the_directory(spark):
    rows = [record(str(i), first=f"F{i % 5}", addresses=[addr(f"{i % 9} Main St", lat=42 + i / 100)])
            for i in range(60)]
    a = registry(spark, rows)
    b = a.repartition(7)
    da = d.build_directory(stage_taxonomies(a), stage_addresses(a))
    db = d.build_directory(stage_taxonomies(b), stage_addresses(b))
    assert sorted(map(tuple, da.collect())) == sorted(map(tuple, db.collect()))


def test_fused_directory_equals_staging_join(spark, data_dir):
    import os

    from clinimap.plans.staging_flow import staged

    for scale in ("sf0.001", "sf0.01"):
        s = staged(spark, os.path.join(data_dir, scale))
        fused = sorted(map(tuple, s.directory().collect()), key=repr)
        assert fused == sorted(map(tuple, s.directory_by_join().collect()), key=repr)
