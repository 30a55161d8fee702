"""The searchable provider directory and its distance, text and ordering operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinimap.functions.formatting import address_line, distance_label
from clinimap.functions.geo import haversine_miles
from clinimap.functions.text import full_name, normalize_query, search_blob
from clinimap.operators.ranking import paginate, top_n, with_global_rank
from clinimap.operators.staging import stage_addresses

# States served by the directory.
DIRECTORY_STATES = ("MA", "RI")

DIRECTORY_COLUMNS = ("first_name", "last_name", "name", "addr1", "city", "state", "zip", "lat", "lon")
DIRECTORY_KEY = ("first_name", "last_name", "addr1", "city", "state", "zip", "lat", "lon")
# Stable tie order of every directory listing: ascending, binary, nulls first.
TIE_ORDER = ("name", "addr1", "city", "state", "zip", "first_name", "last_name", "lat", "lon")


def tie_order(exclude: Sequence[str] = ()) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in TIE_ORDER if c not in exclude]


def practice_locations(addresses: DataFrame, states: Sequence[str] | None = DIRECTORY_STATES) -> DataFrame:
    """Staged addresses whose purpose is LOCATION, optionally in the given states."""
    cond = F.col("address_purpose") == "LOCATION"
    if states is not None:
        cond = cond & F.col("state").isin(list(states))
    return addresses.filter(cond)


def directory_pairs(taxonomies: DataFrame, addresses: DataFrame,
                    states: Sequence[str] = DIRECTORY_STATES) -> DataFrame:
    """Staged taxonomy rows (any code) joined on number to in-state practice locations.

    The taxonomy side is first reduced to one row per (number, name): every
    taxonomy row of a provider carries the same name, so the join yields the
    same distinct rows without fanning out per specialty.
    """
    people = taxonomies.select("number", "first_name", "last_name").distinct()
    places = practice_locations(addresses, states).select(
        "number", "address_1", "city", "state", "postal_code", "latitude", "longitude")
    return people.join(places, "number")


def build_directory(taxonomies: DataFrame, addresses: DataFrame,
                    states: Sequence[str] = DIRECTORY_STATES) -> DataFrame:
    """One row per distinct name and address; namesakes at one address collapse."""
    distinct = directory_pairs(taxonomies, addresses, states).drop("number").distinct()
    return distinct.select(
        "first_name", "last_name", full_name("first_name", "last_name").alias("name"),
        F.col("address_1").alias("addr1"), "city", "state", F.col("postal_code").alias("zip"),
        F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))


def directory_from_cohort(cohort: DataFrame, states: Sequence[str] = DIRECTORY_STATES) -> DataFrame:
    """The directory built straight from cohort records, without the staging self-join.

    Equal to :func:`build_directory` over the cohort's staging tables: every
    cohort record has at least one taxonomy element (the one that put it in
    the cohort) and all its staged taxonomy rows carry the record's names,
    so joining them to the record's addresses only attaches those names.
    Carrying the names through the address flattening saves a second pass
    over the registry and a join shuffle.
    """
    places = practice_locations(stage_addresses(cohort, names=True), states)
    distinct = places.select("first_name", "last_name", "address_1", "city", "state", "postal_code",
                             "latitude", "longitude").distinct()
    return distinct.select(
        "first_name", "last_name", full_name("first_name", "last_name").alias("name"),
        F.col("address_1").alias("addr1"), "city", "state", F.col("postal_code").alias("zip"),
        F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))


def namesake_collisions(taxonomies: DataFrame, addresses: DataFrame,
                        states: Sequence[str] = DIRECTORY_STATES) -> DataFrame:
    """Name-and-address groups that hold two or more distinct provider numbers."""
    keys = ["first_name", "last_name", "address_1", "city", "state", "postal_code"]
    return (directory_pairs(taxonomies, addresses, states)
            .groupBy(*keys).agg(F.countDistinct("number").alias("numbers"))
            .filter(F.col("numbers") >= 2))


def with_distance(df: DataFrame, lat: float, lon: float, col: str = "distance_miles") -> DataFrame:
    """Haversine miles from (lat, lon) to every row; null without usable coordinates."""
    return df.withColumn(col, haversine_miles(F.lit(lat), F.lit(lon), F.col("lat"), F.col("lon")))


def filter_radius(df: DataFrame, lat: float | None, lon: float | None, radius: float | None = 50.0,
                  col: str = "distance_miles") -> DataFrame:
    """Rows within ``radius`` miles of the origin; unlocated rows are dropped.

    Without a full origin every row is kept with a null distance;
    ``radius=None`` is unbounded.
    """
    if lat is None or lon is None:
        return df.withColumn(col, F.lit(None).cast("double"))
    located = with_distance(df, lat, lon, col).filter(F.col(col).isNotNull())
    return located if radius is None else located.filter(F.col(col) <= F.lit(float(radius)))


def text_match(q: str | Column | None, *fields) -> Column:
    """Trimmed, lower-cased ``q`` occurring literally in the lower-cased fields joined by spaces.

    A blank ``q`` matches every row.  ``%`` and ``_`` are plain characters.
    """
    needle = normalize_query(q if isinstance(q, Column) else F.lit(q))
    return (needle == "") | search_blob(*fields).contains(needle)


def directory_text_fields() -> list:
    """Fields searched in a directory row; the empty organisation keeps its slot."""
    return ["name", F.lit(""), "addr1", "city", "state", "zip"]


def search_text(directory: DataFrame, q: str | None) -> DataFrame:
    """Directory rows whose name or address contains ``q``, ignoring case and outer spaces."""
    return directory.filter(text_match(q, *directory_text_fields()))


def nearest_within_radius(directory: DataFrame, lat: float, lon: float, radius: float = 50.0) -> DataFrame:
    """Rows within ``radius`` miles, ranked nearest first with the tie order."""
    near = filter_radius(directory, lat, lon, radius)
    ranked = with_global_rank(near, [F.col("distance_miles").asc_nulls_first(), *tie_order()], "rank")
    return ranked.select("rank", *DIRECTORY_COLUMNS, "distance_miles")


def top_n_nearest(directory: DataFrame, lat: float, lon: float, n: int = 100) -> DataFrame:
    """The ``n`` nearest rows; rows without a distance follow in tie order."""
    measured = with_distance(directory, lat, lon)
    head = top_n(measured, [F.col("distance_miles").asc_nulls_last(), *tie_order()], n, "rank")
    return head.select("rank", *DIRECTORY_COLUMNS, "distance_miles")


def rank_near_first(directory: DataFrame, lat: float, lon: float, max_miles: float | None = 50.0) -> DataFrame:
    """All rows: those within range nearest first, then far and unlocated rows in tie order."""
    measured = with_distance(directory, lat, lon)
    d = F.col("distance_miles")
    unbounded = max_miles is None or max_miles == 0
    within = d.isNotNull() if unbounded else (d.isNotNull() & (d <= F.lit(float(max_miles))))
    flagged = measured.withColumn("within_radius", within)
    order = [F.col("within_radius").desc(), F.when(F.col("within_radius"), d).asc_nulls_last(), *tie_order()]
    ranked = with_global_rank(flagged, order, "rank")
    return ranked.select("rank", "first_name", "last_name", "name", "addr1", "city", "state", "zip",
                         "distance_miles", "within_radius")


def sort_by_city_name(directory: DataFrame, collation: str = "UNICODE") -> DataFrame:
    """Alphabetical listing by city then name in locale (Unicode root) order, nulls as ''."""
    order = [F.collate(F.coalesce(F.col("city"), F.lit("")), collation),
             F.collate(F.coalesce(F.col("name"), F.lit("")), collation),
             *tie_order(exclude=("name", "city"))]
    ranked = with_global_rank(directory, order, "rank")
    return ranked.select("rank", "first_name", "last_name", "name", "addr1", "city", "state", "zip")


def paginate_directory(directory: DataFrame, limit: int = 1000, offset: int = 0) -> DataFrame:
    """One page of the directory in the stable tie order, with 1-based positions."""
    page = paginate(directory, tie_order(), limit, offset, "position")
    return page.select("position", *DIRECTORY_COLUMNS)


def format_listings(measured: DataFrame) -> DataFrame:
    """Listing text: title, address line and a distance label."""
    return measured.select(
        "first_name", "last_name", "addr1", "city", "state", "zip", "lat", "lon",
        F.col("name").alias("title"),
        address_line("addr1", "city", "state", "zip").alias("address_line"),
        distance_label("distance_miles").alias("distance_text"))
