"""Lazy plans of the refine flow: registry extracts to bronze, candidates, rules and silver.

Two shapes share the same operators:

* the *current* flow stages the current record of every provider once
  (a single load, ``run_ts`` fixed), and
* the *history* flow stages every extract side by side, keyed by
  ``extracted_at``, exactly as if each extract had been loaded in turn with
  its own rows in place of the current records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimap.operators import refine, silver
from clinimap.operators.registry import NEUROLOGY_CODE, cohort_records
from clinimap.operators.staging import stage_addresses, stage_taxonomies
from clinimap.session import checkpoint_dir
from clinimap.sources.tables import read_registry

BATCH = ("extracted_at",)


@dataclass
class History:
    extracts: DataFrame
    flagged: DataFrame

    @property
    def candidates(self) -> DataFrame:
        return self.flagged.drop("rules")

    def pinned(self) -> "History":
        """The same history with its flagged candidates checkpointed once.

        Queries that read candidates, accepted and rejected rows in several
        branches then stage and refine the extracts a single time.
        """
        checkpoint_dir(self.flagged.sparkSession)
        return History(self.extracts, self.flagged.checkpoint())

    @property
    def accepted(self) -> DataFrame:
        return refine.accepted_rows(self.flagged)

    @property
    def rejected(self) -> DataFrame:
        return refine.rejected_rows(self.flagged)

    def silver(self) -> DataFrame:
        return silver.replay_history(self.accepted)


def history_from_registry(registry: DataFrame, code: str = NEUROLOGY_CODE) -> History:
    """Every extract staged, reloaded into bronze, refined and validated, keyed by extract."""
    cohort = cohort_records(registry, code)
    tax = stage_taxonomies(cohort, BATCH)
    addr = stage_addresses(cohort, BATCH)
    bronze = refine.reload_bronze_rows(tax, addr, F.col("extracted_at"), BATCH)
    candidates = refine.refine_bronze(bronze, BATCH)
    flagged = refine.with_rule_violations(candidates, BATCH)
    return History(registry.select("extracted_at").distinct(), flagged)


def history(spark: SparkSession, root: str) -> History:
    return history_from_registry(read_registry(spark, root))


def latest_extract(registry: DataFrame):
    """The newest extract time, used as the load time of a current-records reload."""
    return registry.agg(F.max("extracted_at")).first()[0]
