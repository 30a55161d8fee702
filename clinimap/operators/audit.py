"""Audit and coverage queries over the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinimap.functions.text import standardize_text
from clinimap.operators.directory import DIRECTORY_STATES, practice_locations
from clinimap.operators.registry import NEUROLOGY_CODE, has_primary_code


def provider_profile(taxonomies: DataFrame, addresses: DataFrame, npi: str) -> DataFrame:
    """Every (address, taxonomy) pairing of one provider, mailing addresses included."""
    tax = taxonomies.filter(F.col("number") == F.lit(npi))
    addr = addresses.filter(F.col("number") == F.lit(npi))
    return addr.join(tax, "number")


def provider_taxonomies(taxonomies: DataFrame, npi: str) -> DataFrame:
    return taxonomies.filter(F.col("number") == F.lit(npi))


def distinct_states(addresses: DataFrame) -> DataFrame:
    return addresses.select("state").distinct()


def out_of_state(taxonomies: DataFrame, addresses: DataFrame, state: str = "MA") -> DataFrame:
    """Taxonomy rows of providers with no address of any purpose in ``state`` (not distinct)."""
    in_state = addresses.filter(F.col("state") == F.lit(state)).select("number")
    return (taxonomies.join(in_state, "number", "left_anti")
            .select("number", "taxonomy_code", "is_primary"))


def coverage_by_state(addresses: DataFrame) -> DataFrame:
    return addresses.groupBy("state", "address_purpose").agg(
        F.countDistinct("number").alias("providers"), F.count(F.lit(1)).alias("addresses"))


def providers_multi_state(addresses: DataFrame) -> DataFrame:
    practice_state = F.when(F.col("address_purpose") == "LOCATION", F.col("state"))
    return addresses.groupBy("number").agg(
        F.countDistinct("state").alias("states"),
        F.countDistinct(practice_state).alias("practice_states"),
        F.coalesce(F.max(F.col("state") == "MA"), F.lit(False)).alias("has_ma"))


def coordinate_coverage(addresses: DataFrame) -> DataFrame:
    practice = addresses.filter(F.col("address_purpose") == "LOCATION")
    lat, lon = F.col("latitude"), F.col("longitude")
    out_of_range = (lat.isNotNull() & ((lat < -90) | (lat > 90))) | (lon.isNotNull() & ((lon < -180) | (lon > 180)))
    return practice.groupBy("state").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.count(F.when(lat.isNotNull() & lon.isNotNull(), 1)).alias("with_coordinates"),
        F.count(F.when(out_of_range, 1)).alias("out_of_range"))


def approx_providers_per_city(addresses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct providers per practice city (HyperLogLog++ sketch, mergeable)."""
    practice = addresses.filter(F.col("address_purpose") == "LOCATION")
    return practice.groupBy("state", "city").agg(
        F.approx_count_distinct("number", rsd).alias("providers"))


def approx_distance_percentiles(measured: DataFrame, accuracy: int = 10000,
                                col: str = "distance_miles") -> DataFrame:
    """Row count and approximate 50th, 90th and 99th distance percentiles.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them; its rank error is at most n / accuracy.
    """
    located = measured.filter(F.col(col).isNotNull())
    q = F.percentile_approx(col, [0.5, 0.9, 0.99], accuracy)
    return located.agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def select_by_shards(current: DataFrame, shards: DataFrame, description: str = "Neurology",
                     kind: str = "NPI-1") -> DataFrame:
    """Current records matching each shard's state (and city), specialty text and kind.

    The shard table is a fixed, small list of places, so it is broadcast; each
    record's addresses are reduced to distinct (state, city) places first.
    """
    needle = F.lower(F.lit(description))
    eligible = current.filter(
        (F.col("enumeration_type") == F.lit(kind))
        & F.coalesce(F.exists("taxonomies", lambda t: F.lower(t["desc"]).contains(needle)), F.lit(False)))
    places = (eligible.select("number", "extracted_at", F.explode("addresses").alias("a"))
              .select("number", "extracted_at",
                      standardize_text(F.col("a.state"), upper=True).alias("state"),
                      standardize_text(F.col("a.city"), upper=True).alias("city"))
              .distinct())
    wanted = shards.select("shard_rank",
                           standardize_text(F.col("state"), upper=True).alias("shard_state"),
                           standardize_text(F.col("city"), upper=True).alias("shard_city"))
    cond = (places["state"] == wanted["shard_state"]) & (
        wanted["shard_city"].isNull() | (places["city"] == wanted["shard_city"]))
    return (places.join(F.broadcast(wanted), cond)
            .select("shard_rank", "number", "extracted_at").distinct())


def unfindable_providers(current: DataFrame, addresses: DataFrame, code: str = NEUROLOGY_CODE) -> DataFrame:
    """Providers of the specialty that no distance search can find, with the first reason that holds.

    ``current`` are current records, ``addresses`` the staged addresses of the
    cohort.  Reasons, in this order: ``code_spelling`` and ``not_primary`` keep
    a provider out of the cohort; ``no_location``, ``unclear_state``,
    ``out_of_area`` and ``no_coordinates`` out of the searchable directory.
    """
    of_specialty = F.filter("taxonomies", lambda t: F.upper(F.trim(t["code"])) == code)
    providers = current.select("number", of_specialty.alias("held"), has_primary_code(code).alias("in_cohort")).where(F.size("held") > 0)
    in_area, state = F.col("state").isin(list(DIRECTORY_STATES)), F.col("state")
    known = practice_locations(addresses, None).groupBy("number").agg(
        F.bool_or(F.coalesce(in_area, F.lit(False))).alias("in_area"),
        F.bool_or(state.isNull() | ~state.rlike(r"^[A-Za-z]{2}\z")).alias("unclear"),
        F.bool_or(F.coalesce(in_area, F.lit(False)) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("located"))
    misspelled = F.exists("held", lambda t: F.coalesce(t["primary"], F.lit(False)))
    reason = (F.when(~F.col("in_cohort"), F.when(misspelled, "code_spelling").otherwise("not_primary"))
              .when(F.col("in_area").isNull(), "no_location")
              .when(~F.col("in_area"), F.when(F.col("unclear"), "unclear_state").otherwise("out_of_area"))
              .when(~F.col("located"), "no_coordinates"))
    return providers.join(known, "number", "left").select("number", reason.alias("reason")).where("reason is not null")
