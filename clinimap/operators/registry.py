"""Registry-level operators: current records, the specialty cohort and record history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Taxonomy code of general neurology, the directory's target specialty.
NEUROLOGY_CODE = "2084N0400X"


def latest_per_key(df: DataFrame, keys: Sequence[str] = ("number",),
                   order: str = "extracted_at") -> DataFrame:
    """One row per key: the row with the latest ``order`` value.

    Rows sharing key and time are copies, so any of them will do.  The
    ``row_number() = 1`` filter is planned as a group limit that trims rows
    before and after the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def current_records(registry: DataFrame) -> DataFrame:
    """The current record of every provider number, as stored (no trimming)."""
    return latest_per_key(registry, ("number",), "extracted_at")


def has_primary_code(code: str = NEUROLOGY_CODE, taxonomies: str = "taxonomies") -> Column:
    """True when one and the same taxonomy element has ``code`` and primary true.

    A null primary counts as false, and a missing or empty array fails.
    """
    test = F.exists(F.col(taxonomies),
                    lambda t: (t["code"] == F.lit(code)) & F.coalesce(t["primary"], F.lit(False)))
    return F.coalesce(test, F.lit(False))


def filter_primary_specialty(records: DataFrame, code: str = NEUROLOGY_CODE) -> DataFrame:
    """Records naming ``code`` as primary; kept rows retain all their taxonomies."""
    return records.filter(has_primary_code(code))


def distinct_records(registry: DataFrame) -> DataFrame:
    """Registry rows with exact copies removed.

    Rows equal in (number, extracted_at) are copies, so the pair is a key;
    deduplicating on it shuffles two narrow columns' worth of hashing instead
    of comparing nested arrays.
    """
    return registry.dropDuplicates(["number", "extracted_at"])


def _contents_of_cohort(registry: DataFrame, code: str) -> DataFrame:
    """The registry with ``_held``, and without the contents of rows outside the cohort.

    Such rows only tell when a provider's earlier record ends, so just their keys are shuffled.
    """
    keys = ("number", "extracted_at")
    marked = registry.withColumn("_held", has_primary_code(code))
    return marked.select(*[F.col(c) if c in keys else F.when(F.col("_held"), F.col(c)).alias(c) for c in registry.columns], "_held")


def primary_specialty_cohort(registry: DataFrame, code: str = NEUROLOGY_CODE) -> DataFrame:
    """Current records whose primary specialty is ``code``, unchanged."""
    return current_records(_contents_of_cohort(registry, code)).filter("_held").drop("_held")


def cohort_records(registry: DataFrame, code: str = NEUROLOGY_CODE) -> DataFrame:
    """Records of all extracts whose primary specialty is ``code``, copies once."""
    return distinct_records(filter_primary_specialty(registry, code))


def cohort_periods(registry: DataFrame, code: str = NEUROLOGY_CODE) -> DataFrame:
    """``cohort_records`` with ``valid_to``, the extract of the provider's next record; null while there is none."""
    # Copies are dropped and successors found where a provider's rows lie together, after a single shuffle.
    rows = distinct_records(_contents_of_cohort(registry, code).repartition("number"))
    next_record = F.lead("extracted_at").over(Window.partitionBy("number").orderBy("extracted_at"))
    return rows.withColumn("valid_to", next_record).filter("_held").drop("_held")


def registry_number_checks(registry: DataFrame) -> DataFrame:
    """Rows whose number is not exactly ten ASCII digits, with the reason."""
    bad = registry.filter(~F.col("number").rlike(r"^[0-9]{10}\z"))
    reason = F.when(F.length("number") != 10, F.lit("length")).otherwise(F.lit("characters"))
    return (bad.select("number", "extracted_at").distinct()
            .select("number", "extracted_at", reason.alias("reason")))


def registry_record_changes(registry: DataFrame) -> DataFrame:
    """What changed between consecutive distinct records of each provider."""
    rows = distinct_records(registry)
    w = Window.partitionBy("number").orderBy("extracted_at")
    prev = {c: F.lag(c).over(w) for c in ("extracted_at", "basic", "taxonomies", "addresses", "enumeration_type")}
    with_prev = rows.select(
        "number", "extracted_at",
        prev["extracted_at"].alias("previous_extract"),
        (~F.col("basic").eqNullSafe(prev["basic"])).alias("names_changed"),
        (~F.col("taxonomies").eqNullSafe(prev["taxonomies"])).alias("taxonomies_changed"),
        (~F.col("addresses").eqNullSafe(prev["addresses"])).alias("addresses_changed"),
        (~F.col("enumeration_type").eqNullSafe(prev["enumeration_type"])).alias("type_changed"),
    )
    return with_prev.filter(F.col("previous_extract").isNotNull())


def cohort_changes_by_extract(registry: DataFrame, code: str = NEUROLOGY_CODE) -> DataFrame:
    """Providers entering and leaving the cohort, and the cohort size, per extract.

    Each provider contributes +1/-1 cohort-size deltas at the extracts where
    its membership flips; a running sum over the (small) per-extract totals
    gives the size, so no per-provider state is carried across extracts.
    """
    rows = distinct_records(registry).select("number", "extracted_at", has_primary_code(code).alias("in_cohort"))
    w = Window.partitionBy("number").orderBy("extracted_at")
    flagged = rows.withColumn("prev_in", F.lag("in_cohort").over(w))
    entered = F.col("in_cohort") & ~F.coalesce(F.col("prev_in"), F.lit(False))
    left = ~F.col("in_cohort") & F.coalesce(F.col("prev_in"), F.lit(False))
    per_extract = flagged.groupBy("extracted_at").agg(
        F.count(F.when(entered, 1)).alias("entered"),
        F.count(F.when(left, 1)).alias("left"),
    )
    running = Window.orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, 0)
    return per_extract.select(
        "extracted_at", "entered", "left",
        F.sum(F.col("entered") - F.col("left")).over(running).cast("long").alias("in_cohort"),
    )


def extract_delivery_report(registry: DataFrame) -> DataFrame:
    """Rows, providers, repeated and late rows per extract, in arrival order.

    ``registry`` must be the file scan itself: arrival order is the stored
    order, read from the scan's ``_metadata`` (file path, row index).  A row
    is late when a row of a later extract is stored before it, that is when
    it lies after the first stored row of any later extract.  The first
    positions form one row per extract, a table that is broadcast.
    """
    position = F.struct(F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.row_index").alias("row"))
    rows = registry.select("number", "extracted_at", position.alias("_pos"))
    firsts = rows.groupBy("extracted_at").agg(F.min("_pos").alias("_first"))
    later = Window.orderBy(F.col("extracted_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    thresholds = firsts.select("extracted_at", F.min("_first").over(later).alias("_later_first"))
    late = F.coalesce(F.col("_pos") > F.col("_later_first"), F.lit(False))
    flagged = rows.join(F.broadcast(thresholds), "extracted_at").withColumn("_late", late)
    # Rows equal in (number, extracted_at) are copies, so distinct rows of an
    # extract are its distinct numbers.
    return (flagged.groupBy("extracted_at")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("number").alias("providers"),
                 F.count(F.when(F.col("_late"), 1)).alias("late_rows"))
            .select("extracted_at", "rows", "providers",
                    (F.col("rows") - F.col("providers")).alias("repeated_rows"), "late_rows"))
