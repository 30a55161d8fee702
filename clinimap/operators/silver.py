"""Silver upserts: one-extract merge and the replay of a whole extract history.

Silver holds one row per (npi, address_key) and is never deleted from.  A
new key is inserted with ``ingested_at = run_ts``; a matched key whose
source hash differs takes the source's names, address, coordinates and hash
with ``updated_at = run_ts``; an equal hash changes nothing (so name-only
changes are never applied); keys absent from the source stay.

Because the hash of a key's silver row after any extract equals the hash of
the last accepted candidate for that key, the outcome of every extract can
be derived with windows over each key's accepted candidates in extract
order.  :func:`replay_history` thus applies any number of extracts in one
distributed job instead of a chain of sequential merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinimap.schemas import SILVER_COLUMNS

KEY = ("npi", "address_key")
REPLACED = ("first_name", "last_name", "addr1", "addr2", "city", "state", "zip5", "lat", "lon", "source_hash")


def merge_silver(target: DataFrame, source: DataFrame, run_ts) -> DataFrame:
    """Upsert one extract's accepted candidates into a silver snapshot.

    A full outer join on the key; each side is tagged with a marker column
    so that side presence never depends on a nullable business field.
    """
    ts = F.lit(run_ts).cast("timestamp") if not hasattr(run_ts, "_jc") else run_ts
    t = target.select(*SILVER_COLUMNS, F.lit(True).alias("_in_target"))
    s = source.select(*KEY, *[F.col(c).alias(f"_src_{c}") for c in REPLACED], F.lit(True).alias("_in_source"))
    joined = t.join(s, list(KEY), "full_outer")
    in_t = F.coalesce(F.col("_in_target"), F.lit(False))
    in_s = F.coalesce(F.col("_in_source"), F.lit(False))
    changed = in_s & (~in_t | (F.col("source_hash") != F.col("_src_source_hash")))
    out = []
    for c in SILVER_COLUMNS:
        if c in KEY:
            out.append(F.col(c))
        elif c in REPLACED:
            out.append(F.when(changed, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "ingested_at":
            out.append(F.when(in_t, F.col(c)).otherwise(ts).alias(c))
        elif c == "updated_at":
            out.append(F.when(changed & in_t, ts).otherwise(F.col(c)).alias(c))
    return joined.select(*out)


def with_outcomes(accepted: DataFrame, extract_col: str = "extracted_at") -> DataFrame:
    """Label each accepted candidate 'inserted', 'updated' or 'unchanged' for its extract.

    Per key, in extract order: the first candidate inserts; a later one
    updates when its hash differs from the previous candidate's hash.
    """
    w = Window.partitionBy(*KEY).orderBy(extract_col)
    prev_hash = F.lag("source_hash").over(w)
    first = F.row_number().over(w) == 1
    outcome = (F.when(first, F.lit("inserted"))
               .when(F.col("source_hash") != prev_hash, F.lit("updated"))
               .otherwise(F.lit("unchanged")))
    return accepted.withColumn("outcome", outcome)


def replay_history(accepted: DataFrame, extract_col: str = "extracted_at") -> DataFrame:
    """Silver after applying every extract's accepted candidates in extract order, from empty."""
    labelled = with_outcomes(accepted, extract_col)
    changes = labelled.filter(F.col("outcome") != "unchanged")
    w = Window.partitionBy(*KEY)
    last_change = F.max(extract_col).over(w)
    stamped = (changes
               .withColumn("ingested_at", F.min(extract_col).over(w))
               .withColumn("_last_change", last_change)
               .filter(F.col(extract_col) == F.col("_last_change")))
    updated_at = F.when(F.col("outcome") == "updated", F.col(extract_col)).cast("timestamp")
    return stamped.withColumn("updated_at", updated_at).select(*SILVER_COLUMNS)


def silver_from_log(log: DataFrame) -> DataFrame:
    """Silver as the latest logged row of each key."""
    w = Window.partitionBy(*KEY).orderBy(F.col("committed_extract").desc())
    return log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(*SILVER_COLUMNS)


def outcome_counts(accepted: DataFrame, flagged: DataFrame, extracts: DataFrame,
                   extract_col: str = "extracted_at") -> DataFrame:
    """Per extract: inserted, updated, unchanged, target-only and rejected counts.

    ``extracts`` lists every extract (one row each).  Target-only rows are
    silver rows that existed before the extract and whose key it did not
    offer: the running total of insertions before it, minus its matches.
    """
    labelled = with_outcomes(accepted, extract_col)
    merged = labelled.groupBy(extract_col).agg(
        F.count(F.when(F.col("outcome") == "inserted", 1)).alias("inserted"),
        F.count(F.when(F.col("outcome") == "updated", 1)).alias("updated"),
        F.count(F.when(F.col("outcome") == "unchanged", 1)).alias("unchanged"))
    rejected = (flagged.filter(F.size("rules") > 0).groupBy(extract_col)
                .agg(F.count(F.lit(1)).alias("rejected")))
    # One row per extract: a small table, so the per-extract joins are broadcast.
    per = (extracts.select(extract_col).distinct()
           .join(F.broadcast(merged), extract_col, "left")
           .join(F.broadcast(rejected), extract_col, "left")
           .na.fill(0, ["inserted", "updated", "unchanged", "rejected"]))
    before = Window.orderBy(extract_col).rowsBetween(Window.unboundedPreceding, -1)
    size_before = F.coalesce(F.sum("inserted").over(before), F.lit(0))
    return per.select(
        extract_col, F.col("inserted").cast("long").alias("inserted"),
        F.col("updated").cast("long").alias("updated"), F.col("unchanged").cast("long").alias("unchanged"),
        (size_before - F.col("updated") - F.col("unchanged")).cast("long").alias("target_only"),
        F.col("rejected").cast("long").alias("rejected"))


def address_history(accepted: DataFrame, extract_col: str = "extracted_at") -> DataFrame:
    """Per (npi, address_key): first and last accepting extract and how many accepted it."""
    return accepted.groupBy(*KEY).agg(
        F.min(extract_col).alias("first_extract"), F.max(extract_col).alias("last_extract"),
        F.count(F.lit(1)).alias("extracts"))


def stale_addresses(silver: DataFrame, candidates: DataFrame, accepted: DataFrame,
                    extract_col: str = "extracted_at") -> DataFrame:
    """Silver rows whose key the provider's latest offering extract did not accept."""
    latest = candidates.groupBy("npi").agg(F.max(extract_col).alias("_latest"))
    current = (accepted.join(latest, "npi")
               .filter(F.col(extract_col) == F.col("_latest"))
               .select(*KEY).distinct())
    history = address_history(accepted, extract_col).select(*KEY, F.col("last_extract").alias("last_offered"))
    return (silver.join(current, list(KEY), "left_anti")
            .join(history, list(KEY), "left")
            .select("npi", "address_key", "ingested_at", "updated_at", "last_offered"))


def shared_addresses(silver: DataFrame) -> DataFrame:
    """Address keys held by two or more distinct providers, with their provider count.

    ``countDistinct`` is planned as a partial aggregation on (key, npi) first,
    so a campus key shared by a large share of providers is pre-aggregated
    on the map side rather than gathered into one task.
    """
    return (silver.groupBy("address_key").agg(F.countDistinct("npi").alias("providers"))
            .filter(F.col("providers") >= 2))
