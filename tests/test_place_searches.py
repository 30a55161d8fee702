"""Search maps, place searches, city plans, listings and harvested directories against plain versions; all rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from builders import addr, record, registry, tax
from clinimap.operators import harvest, listings, place_search, search_map
from clinimap.operators.directory import directory_from_cohort
from clinimap.operators.registry import current_records
from clinimap.operators.staging import registry_addresses, stage_addresses

EXPORTED = "export_id long, position int, name string, org string, addr1 string, city string, state string, zip string"


def miles(a, b, c, d):
    h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(math.radians(a)) * math.cos(math.radians(c)) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 3958.7613 * math.asin(min(1.0, math.sqrt(h)))


def test_search_map_publishes_the_smallest_squares_with_enough_positions(spark):
    draw = random.Random(1)
    spots = [(round(42 + draw.gauss(0, 0.02), 3), round(-71 + draw.gauss(0, 0.02), 3)) for _ in range(300)]
    spots += [(round(draw.uniform(-30, 60), 2), round(draw.uniform(-180, 180), 2)) for _ in range(300)]
    spots += [(10.0, 10.0)] * 50 + [(90.0, 180.0), (-90.0, -180.0)]  # one person's searches, and the map's corners
    left, want = list(enumerate(spots)), {}
    for side in search_map.SIDES:
        squares = defaultdict(list)
        for i, (lat, lon) in left:
            squares[math.floor(lat / side), math.floor(lon / side)].append((i, (lat, lon)))
        left = []
        for (y, x), held in squares.items():
            if len({at for _, at in held}) >= 5:
                want[side, y * side, x * side] = len(held)
            else:
                left += held
    table = spark.createDataFrame([(i, *at) for i, at in enumerate(spots)], "request_id long, lat double, lon double")
    assert {(r.side, r.south, r.west): r.searches for r in search_map.search_areas(table, 5).collect()} == want
    assert search_map.search_areas(table.limit(0)).count() == 0


def test_listings_take_the_strictest_level_with_a_provider(spark):
    rows = [record("1000000001", "Ana", "Doe", addresses=[addr("1 Main St.", zip_="02114-1000"), addr("5 Old Rd", purpose="MAILING")]),
            record("1000000001", "Ana", "Roe", addresses=[addr("7 New Rd", city="Salem", zip_="01970")]),
            record("1000000002", "ana", "doe", addresses=[addr("2 Elm St")]),
            record("1000000003", "Bo", "Li", addresses=[addr(None, zip_=None), addr("", city="", zip_="")]),
            record("12345", "Cy", "Ng"), record("1000000004", None, None)]
    asked = [("Ana Doe", "", "1 MAIN ST", "boston", "MA", "02114"), ("ANA DOE", "", "9 Far St", "Boston", "MA", "02114"),
             ("Ana Doe", "", "", "Boston", "MA", None), ("", "Ana Roe", "7 new rd", "Salem", "MA", "01970"), ("Ana Doe", "", "5 Old Rd", "Nome", "AK", "99762"),
             ("Bo Li", "", "", "", "", ""), ("Bo Li", "", "", "Boston", "ma", ""), ("Cy Ng", "", "1 Main St", "Boston", "MA", "02114"), ("", "", "1 Main St", "Boston", "MA", "02114")]
    table = spark.createDataFrame([(1, i, *row) for i, row in enumerate(asked)], EXPORTED)
    found = {r.position: (r.level, r.candidates, r.number) for r in listings.identify_listings(table, registry(spark, rows)).collect()}
    nobody = ("none", 0, None)
    assert found == {0: ("address", 1, "1000000001"), 1: ("zip", 2, None), 2: ("city", 2, None), 3: ("address", 1, "1000000001"), 4: nobody,
                     5: nobody, 6: ("city", 1, "1000000003"), 7: nobody, 8: nobody}


@pytest.fixture(scope="module")
def region(spark):
    """Providers of several towns, two of them with one name in different states, and one far from everybody."""
    draw = random.Random(5)
    towns = [("Salem", "MA", "01970", 42.5, -70.9), ("Salem", "NH", "03079", 42.8, -71.2), ("Boston", "MA", "02114", 42.36, -71.06),
             ("Albany", "NY", "12207", 42.65, -73.75), ("Nome", "AK", "99762", 64.5, -165.4), ("Utica", "NY", "13501", 43.1, -75.23)]
    rows = []
    for i in range(150):
        city, state, zip_, lat, lon = towns[i % 6 if i % 4 else 3]
        place = addr(f"{i % 40} Main St", city=city, state=state, zip_=zip_, lat=None if i % 29 == 0 else round(lat + draw.gauss(0, 0.2), 3), lon=round(lon + draw.gauss(0, 0.2), 3))
        rows.append(record(f"{1000000000 + i}", f"P{i % 60}", "Doe", taxonomies=[tax(primary=i % 7 != 0)], addresses=[place]))
    return current_records(registry(spark, rows)).cache()


def test_place_searches_find_the_providers_around_the_named_place(spark, region):
    texts = ["SALEM", "SALEM NH", "02114", "NOME", "NOWHERE", "BOSTON"]
    cohort = region.where(harvest.is_cohort())
    directory = directory_from_cohort(cohort)
    got = place_search.answer_places(spark.createDataFrame([(t, 1) for t in texts], "text string, requests long"), registry_addresses(region), directory, n=7)
    places = defaultdict(list)
    for r in registry_addresses(region).where("latitude is not null").collect():
        for terms, place in (((r.postal_code,), r.postal_code), ((r.city, f"{r.city} {r.state}"), f"{r.city}, {r.state}")):
            places[place, terms].append((float(r.latitude), float(r.longitude)))
    listed, want = directory.where("lat is not null").collect(), {}
    for text in texts:
        options = []
        for (place, terms), held in places.items():
            centre = median(a for a, _ in held), median(b for _, b in held)
            near = sorted((miles(*centre, d.lat, d.lon), d.name, d.addr1) for d in listed if miles(*centre, d.lat, d.lon) <= 50)
            if text in terms and near:
                options.append((-len(held), place, near))
        if options:
            _, place, near = min(options)
            want |= {(text, i): (place, name, street, round(d, 6)) for i, (d, name, street) in enumerate(near[:7], 1)}
    assert {(r.text, r["rank"]): (r.place, r.name, r.addr1, round(r.distance_miles, 6)) for r in got.collect()} == want
    assert {text for text, _ in want} == {"SALEM", "SALEM NH", "02114", "BOSTON"}


def test_cities_are_chosen_by_the_searches_they_newly_serve(spark, region):
    draw = random.Random(6)
    spots = [(42.65, -73.75), (43.1, -75.23), (42.36, -71.06), (64.5, -165.4), (42.9, -74.5), (0.0, 0.0)]
    asked = [(i, round(lat + draw.gauss(0, 0.2), 2), round(lon + draw.gauss(0, 0.2), 2)) for i in range(120) for lat, lon in [draw.choice(spots)]]
    practices = stage_addresses(region)
    got = place_search.choose_cities(spark.createDataFrame(asked, "request_id long, lat double, lon double"), practices)
    cities, listed, open_ = defaultdict(list), [], set(range(120))
    for r in practices.where("latitude is not null").collect():
        at = (float(r.latitude), float(r.longitude))
        (listed if r.state in ("MA", "RI") else cities[r.state, r.city]).append((r.number, at))
    reach = {key: {i for i, *at in asked if any(miles(*at, *p) <= 50 for _, p in held)} for key, held in [*cities.items(), ("listed", listed)]}
    open_ -= reach.pop("listed")
    want = []
    while any(reach[key] & open_ for key in reach):
        best = min(reach, key=lambda key: (-len(reach[key] & open_), -len({n for n, _ in cities[key]}), key))
        gained = len(reach[best] & open_)
        open_ -= reach[best]
        want.append((len(want) + 1, best[1], best[0], gained, 120 - len(open_)))
    assert [tuple(r) for r in got.orderBy("rank").collect()] == want and len(want) >= 3


def test_a_failed_run_keeps_its_shards_in_the_directory(spark):
    def provider(number, street, first="Ana", code="2084N0400X"):
        return {"number": number, "enumeration_type": "NPI-1", "basic": {"first_name": first, "last_name": "Doe"},
                "taxonomies": [{"code": code, "desc": "Neurology", "primary": True}],
                "addresses": [{"address_1": street, "city": "boston", "state": "MA", "postal_code": "02114", "address_purpose": "LOCATION"},
                              {"address_1": "far", "city": "Nome", "state": "AK", "postal_code": "99762", "address_purpose": "LOCATION"}]}

    def page(run, shard, hour, records, status=200, skip=0):
        return run, shard, skip, status, json.dumps({"results": records}), dt.datetime(2024, 1, run, hour)

    pages = [page(1, 1, 1, [provider("1", "old"), provider("2", "two")]), page(2, 1, 1, [provider("1", "lost")]), page(2, 1, 2, [], 500, 200),
             page(1, 2, 1, [provider("3", "gone")]), page(2, 2, 3, [provider("1", "new", None), provider("4", "four", code="x"), provider(None, "nobody")]),
             page(1, 3, 1, [provider("5", "early")]), page(1, 3, 2, [], 500, 200), page(2, 3, 1, [provider("5", "late")]), page(2, 3, 2, [], 500, 200)]
    table = spark.createDataFrame(pages + pages[:1], "run_id int, shard_rank int, skip int, status int, body string, fetched_at timestamp")
    got = harvest.harvested_directory(table).select("number", "name", "addr1", "city", "run_id")
    assert sorted(map(tuple, got.collect())) == [("1", "Doe", "new", "BOSTON", 2), ("2", "Ana Doe", "two", "BOSTON", 1), ("5", "Ana Doe", "late", "BOSTON", 2)]
    assert harvest.harvested_directory(table.where(F.lit(False))).count() == 0
