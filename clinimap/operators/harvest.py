"""Captured registry search pages: stop rules, record extraction and harvest extracts.

A harvest requests each shard (a state, or a state and city) page by page
and stops at the first failed or empty page, or at the record cap.  The
captured responses are a table of pages, so the stop rules become a
per-shard minimum over "bad" page offsets, and record extraction a
``posexplode`` of the kept pages' parsed bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinimap.functions.text import full_name, is_json
from clinimap.operators.directory import practice_locations
from clinimap.operators.registry import NEUROLOGY_CODE, has_primary_code
from clinimap.operators.staging import stage_addresses
from clinimap.schemas import COORD, HARVEST_RECORD

# Records requested per page and the most a shard may return.
PAGE_SIZE = 200
MAX_RECORDS = 1200

SHARD = ("run_id", "shard_rank")
RECORD_FIELDS = [f.name for f in HARVEST_RECORD.fields]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages with their parsed results and a page ``kind``.

    kind is 'error' (status not 200), 'invalid' (not a JSON object with a
    results array), 'empty' (an empty results array) or 'ok'.  Records are
    parsed one by one; a field of the wrong type is null in its record and
    voids neither the page nor the shard's later pages.
    """
    distinct = pages.dropDuplicates([*SHARD, "skip"])
    inner = F.get_json_object("body", "$.results")
    whole = is_json("body") & inner.startswith("[")
    parsed = distinct.withColumn("_items", F.from_json(F.when(whole, inner), T.ArrayType(T.StringType())))
    valid = F.col("_items").isNotNull()
    kind = (F.when(F.col("status") != 200, F.lit("error"))
            .when(~valid, F.lit("invalid"))
            .when(F.size("_items") == 0, F.lit("empty"))
            .otherwise(F.lit("ok")))
    return parsed.select("*", kind.alias("kind"), 
                         F.transform("_items", lambda item: F.from_json(item, HARVEST_RECORD)).alias("results")).drop("_items")


def with_cut(parsed: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """Flag pages kept by the stop rules and attach the shard's cut.

    Among pages with ``skip < max_records`` in skip order, the first page
    that is not 'ok' is the cut; pages before it are kept.  A short page does
    not cut.  The cut is a combinable per-shard aggregate (one row per run
    and shard) joined back, so no shard's pages are gathered into one task.
    """
    capped = F.col("skip") < max_records
    bad = capped & (F.col("kind") != "ok")
    cuts = (parsed.filter(bad).groupBy(*SHARD)
            .agg(F.min("skip").alias("cut_skip"), F.min_by("kind", "skip").alias("cut_kind")))
    flagged = parsed.join(cuts, list(SHARD), "left")
    kept = capped & (F.col("cut_skip").isNull() | (F.col("skip") < F.col("cut_skip")))
    return flagged.withColumn("kept", kept)


def page_records(pages: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """One row per record of every kept page, with its page offset and 0-based position."""
    kept = with_cut(parse_pages(pages), max_records).filter("kept")
    exploded = kept.select(*SHARD, "skip", F.posexplode("results").alias("position", "r"))
    return exploded.select(*SHARD, "skip", "position", *[F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS])


def stop_report(pages: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """Per shard of a run: pages, kept pages and records, and where and why the harvest stopped."""
    flagged = with_cut(parse_pages(pages), max_records)
    last_page = (max_records - 1) // PAGE_SIZE * PAGE_SIZE
    agg = flagged.groupBy(*SHARD).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("kept"), 1)).alias("kept_pages"),
        F.first("cut_skip", ignorenulls=True).alias("stop_skip"),
        F.first("cut_kind", ignorenulls=True).alias("cut_kind"),
        F.max(F.col("kept") & (F.col("skip") == last_page)).alias("_capped"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.size("results"))), F.lit(0)).cast("long").alias("kept_records"))
    stop = (F.when(F.col("cut_kind").isNotNull(), F.col("cut_kind"))
            .when(F.col("_capped"), F.lit("cap")).otherwise(F.lit("none")))
    return agg.select(*SHARD, "pages", "kept_pages", stop.alias("stop"),
                      F.col("stop_skip").cast("int").alias("stop_skip"), "kept_records")


def is_cohort(code: str = NEUROLOGY_CODE) -> Column:
    return has_primary_code(code)


def shard_grid(pages: DataFrame, shards: DataFrame, max_shards: int = 10_000) -> DataFrame:
    """Every (run, shard) pair: each run of the pages against the fixed shard list.

    The shard list is a small fixed table; it is read once (its size is
    checked) and expanded into every run row as a literal array, so no join
    without keys is needed.
    """
    rows = shards.select("shard_rank", "state", "city").limit(max_shards + 1).collect()
    if len(rows) > max_shards:
        raise ValueError(f"shard list larger than {max_shards} rows")
    literal = F.array(*[F.struct(F.lit(r["shard_rank"]).cast("int").alias("shard_rank"),
                                 F.lit(r["state"]).cast("string").alias("state"),
                                 F.lit(r["city"]).cast("string").alias("city")) for r in rows])
    runs = pages.select("run_id").distinct()
    if not rows:
        return runs.select("run_id", F.lit(None).cast("int").alias("shard_rank"),
                           F.lit(None).cast("string").alias("state"),
                           F.lit(None).cast("string").alias("city")).limit(0)
    return runs.select("run_id", F.explode(literal).alias("s")).select("run_id", "s.*")


def shard_counts(pages: DataFrame, shards: DataFrame, code: str = NEUROLOGY_CODE) -> DataFrame:
    """Harvested and cohort records per run and shard, zero for shards that returned nothing."""
    counts = page_records(pages).groupBy(*SHARD).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(is_cohort(code), 1)).alias("cohort_records"))
    return (shard_grid(pages, shards).join(counts, list(SHARD), "left")
            .select(*SHARD, "state", "city",
                    F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                    F.coalesce("cohort_records", F.lit(0)).cast("long").alias("cohort_records")))


def raw_extracts(records: DataFrame, shards: DataFrame, code: str = NEUROLOGY_CODE) -> DataFrame:
    """The per-run Rhode Island and Massachusetts extracts of primary-specialty records.

    RI keeps every cohort record of the whole-state RI shard.  MA keeps, per
    run and number, the first cohort record over the MA shards in
    (shard_rank, skip, position) order.  The two are not deduplicated
    against each other.  The shard list is small and fixed, so it is
    broadcast.
    """
    places = shards.select("shard_rank", F.col("state").alias("_shard_state"), F.col("city").alias("_shard_city"))
    cohort = records.filter(is_cohort(code)).join(F.broadcast(places), "shard_rank")
    ri = (cohort.filter((F.col("_shard_state") == "RI") & F.col("_shard_city").isNull())
          .withColumn("extract_state", F.lit("RI")))
    w = Window.partitionBy("run_id", "number").orderBy("shard_rank", "skip", "position")
    ma = (cohort.filter(F.col("_shard_state") == "MA")
          .withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
          .withColumn("extract_state", F.lit("MA")))
    cols = ["run_id", "extract_state", "shard_rank", "skip", "position", *RECORD_FIELDS]
    return ri.select(*cols).unionByName(ma.select(*cols))


def newest_records(pages: DataFrame) -> DataFrame:
    """Each provider's newest harvested record, with its ``run_id``, from the best run of every shard.

    That is the newest run that no error or invalid page cut short or, where
    there is none, the newest; so a failed run doesn't empty a shard.
    """
    seen = pages.groupBy(*SHARD).agg(F.max("fetched_at").alias("latest"))
    complete = (~F.col("stop").isin("error", "invalid")).alias("complete")
    best = (stop_report(pages).join(seen, list(SHARD)).groupBy("shard_rank")
            .agg(F.max(F.struct(complete, "latest", "run_id")).alias("best")).select("shard_rank", "best.run_id"))
    chosen = pages.join(best, list(SHARD), "left_semi")
    fetched = chosen.groupBy(*SHARD, "skip").agg(F.max("fetched_at").alias("fetched_at"))
    records = page_records(chosen).where("number is not null").join(fetched, [*SHARD, "skip"])
    newest = Window.partitionBy("number").orderBy(F.desc("fetched_at"), "shard_rank", "skip", "position")
    return records.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").select("run_id", *RECORD_FIELDS)


def harvested_directory(pages: DataFrame, code: str = NEUROLOGY_CODE) -> DataFrame:
    """The practice locations of all harvested providers with the primary specialty, and the run each comes from."""
    nowhere = F.lit(None).cast(COORD)  # search pages carry no coordinates
    cohort = newest_records(pages).where(is_cohort(code)).withColumn("addresses", F.transform(
        "addresses", lambda a: a.withField("latitude", nowhere).withField("longitude", nowhere)))
    return practice_locations(stage_addresses(cohort, ("run_id",), names=True)).select(
        "number", full_name("first_name", "last_name").alias("name"), F.col("address_1").alias("addr1"), "city", "state",
        F.col("postal_code").alias("zip"), F.col("run_id").cast("long").alias("run_id"))
