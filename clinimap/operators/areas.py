"""Areas and addresses: positions taken from the neighbourhood, practice sites, and counts within reach."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinimap.functions.hashing import address_key
from clinimap.functions.text import clean_address_text, zip5
from clinimap.operators.nearest import nearest_places, usable_coordinates
from clinimap.operators.service import count_holders_within, count_within
from clinimap.session import checkpoint_dir

REACH_MILES = 50.0
# Words of an address line that are shortened wherever they stand.
STREET_WORDS = {
    "STREET": "ST", "AVENUE": "AVE", "ROAD": "RD", "BOULEVARD": "BLVD", "DRIVE": "DR",
    "PLACE": "PL", "COURT": "CT", "PLAZA": "PLZ", "PARKWAY": "PKWY", "LANE": "LN",
}


def median_position(rows: DataFrame, keys: Sequence[str], lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Per group the exact median latitude and longitude, as ``median_lat, median_lon``, each taken alone, and its ``rows``.

    Equal coordinates of a group are counted before they are shuffled to it, so
    the group's task holds its distinct coordinates but not its rows.  The
    input is read once for both.
    """
    both = F.array(*[F.struct(F.lit(axis).alias("axis"), F.col(c).cast("double").alias("value")) for axis, c in (("lat", lat), ("lon", lon))])
    counts = rows.select(*keys, F.explode(both).alias("c")).groupBy(*keys, "c.axis", "c.value").agg(F.count("*").alias("times"))
    of = lambda axis, column: F.when(F.col("axis") == axis, F.col(column))
    return counts.groupBy(*keys).agg(*[F.percentile(of(axis, "value"), 0.5, F.col("times")).alias(f"median_{axis}") for axis in ("lat", "lon")],
                                     F.sum(of("lat", "times")).alias("rows"))


def locate_addresses(staged: DataFrame, every: DataFrame) -> DataFrame:
    """Practice addresses with a position: their own, or that of other addresses at the same place.

    ``staged`` are staging addresses, ``every`` all addresses of the registry.
    An address without usable coordinates takes the medians over those with the
    same cleaned address, else the same ZIP code, else the same city; ``source``
    says which.  ``every`` is read once; all levels take their medians from its
    stored positions.
    """
    checkpoint_dir(staged.sparkSession)
    clean = {"_addr1": clean_address_text("address_1"), "_city": clean_address_text("city"),
             "_state": F.upper(F.trim("state")), "_zip5": zip5("postal_code")}
    levels = {"address": ["_addr1", "_city", "_state", "_zip5"], "zip": ["_zip5"], "city": ["_city", "_state"]}
    columns = [c for c in staged.columns if c not in ("latitude", "longitude", "address_purpose", "address_2")]
    own = staged.where("address_purpose = 'LOCATION'").withColumns(clean).withColumn("_own", usable_coordinates("latitude", "longitude"))
    known = every.where(usable_coordinates("latitude", "longitude")).select(
        *[c.alias(name) for name, c in clean.items()], "latitude", "longitude").checkpoint()

    placed = own
    for source, keys in levels.items():
        given = F.lit(True)
        for key in keys:
            given = given & F.coalesce(F.col(key) != "", F.lit(False))
        medians = median_position(known.where(given), keys)
        placed = placed.join(medians.select(*keys, F.struct(
            F.col("median_lat").alias("latitude"), F.col("median_lon").alias("longitude"), F.lit(source).alias("source")).alias(f"_by_{source}")), keys, "left")
    itself = F.struct(*[F.col(c).cast("double").alias(c) for c in ("latitude", "longitude")], F.lit("own").alias("source"))
    first = F.coalesce(F.when(F.col("_own"), itself), *[F.col(f"_by_{source}") for source in levels])
    return placed.withColumn("_at", first).select(*columns, "_at.latitude", "_at.longitude", F.coalesce("_at.source", F.lit("none")).alias("source"))


def one_spaced(text: str | Column) -> Column:
    """Runs of white space, tabs and no-break spaces included, as one space; none at the ends."""
    text = F.col(text) if isinstance(text, str) else text
    return F.trim(F.regexp_replace(text, r"[\s\p{Z}]+", " "))


def short_street(line: str) -> Column:
    """An upper-case address line with common street words in their short form; only whole words change."""
    short = F.create_map(*[F.lit(x) for pair in STREET_WORDS.items() for x in pair])
    return F.array_join(F.transform(F.split(one_spaced(line), " "), lambda word: F.coalesce(F.try_element_at(short, word), word)), " ")


def practice_sites(accepted: DataFrame) -> DataFrame:
    """One row per practice site: differently spelled addresses of one place, with its providers.

    ``accepted`` are valid silver candidates.  The spelling that most providers
    use stands for the site.  House numbers and suites keep sites apart.
    """
    site = address_key(short_street("addr1"), one_spaced("city"), "state", "zip5")
    rows = accepted.withColumn("site_key", site)
    spelled = rows.groupBy("site_key", "address_key").agg(F.countDistinct("npi").alias("users"))
    spelling = spelled.groupBy("site_key").agg(
        F.min_by("address_key", F.struct(-F.col("users"), F.col("address_key"))).alias("address_key"), F.count("*").alias("spellings"))
    providers = rows.groupBy("site_key").agg(F.countDistinct("npi").alias("providers"))
    medians = median_position(rows.where(usable_coordinates("lat", "lon")), ["site_key"], "lat", "lon")
    return spelling.join(providers, "site_key").join(medians, "site_key", "left").select(
        "site_key", "address_key", "spellings", "providers", F.col("median_lat").alias("lat"), F.col("median_lon").alias("lon"))


def underserved_areas(every: DataFrame, practices: DataFrame, searches: DataFrame, reach: float = REACH_MILES) -> DataFrame:
    """Per ZIP code: its centre, how far the nearest practice is, and providers and searches within reach.

    ``every`` are all addresses of the registry, ``practices`` the practice
    addresses of the specialty, ``searches`` the distinct searches with
    ``request_id, lat, lon``.
    """
    checkpoint_dir(every.sparkSession)
    in_areas = every.where(usable_coordinates("latitude", "longitude")).withColumn("zip5", F.substring("postal_code", 1, 5))
    centres = median_position(in_areas.where(F.col("zip5").rlike(r"^[0-9]{5}\z")), ["zip5"]).drop("rows").toDF("zip5", "lat", "lon").checkpoint()
    places = practices.where(usable_coordinates("latitude", "longitude")).select(
        "number", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon")).checkpoint()
    origins = centres.select(F.col("zip5").alias("id"), F.col("lat").alias("origin_lat"), F.col("lon").alias("origin_lon"), F.lit(reach).alias("radius"))
    # Only the distance to the nearest matters, so places at one position are one.
    spots = places.select("lat", "lon").distinct().select("lat", "lon", F.struct("lat", "lon").alias("key"), F.lit(0).alias("position"), F.struct("lat").alias("place"))
    nearest = nearest_places(centres.select(F.col("lat").alias("at_lat"), F.col("lon").alias("at_lon")).distinct(), spots, 1)
    providers = count_holders_within(origins, places).toDF("zip5", "providers")
    asked = count_within(origins, searches.select("lat", "lon", F.lit(1).cast("long").alias("weight"))).toDF("zip5", "searches")
    return (centres.join(nearest.select(F.col("at_lat").alias("lat"), F.col("at_lon").alias("lon"), "distance_miles"), ["lat", "lon"], "left")
            .join(providers, "zip5", "left").join(asked, "zip5", "left")
            .select("zip5", "lat", "lon", F.col("distance_miles").alias("nearest_miles"),
                    F.coalesce("providers", F.lit(0)).cast("long").alias("providers"), F.coalesce("searches", F.lit(0)).cast("long").alias("searches")))
