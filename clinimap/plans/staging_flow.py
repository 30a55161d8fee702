"""Lazily staged tables derived from a registry folder, shared by query modules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clinimap.operators.directory import build_directory, directory_from_cohort
from clinimap.operators.registry import NEUROLOGY_CODE, primary_specialty_cohort
from clinimap.operators.staging import stage_addresses, stage_taxonomies
from clinimap.sources.tables import read_registry


@dataclass
class Staged:
    registry: DataFrame
    cohort: DataFrame
    taxonomies: DataFrame
    addresses: DataFrame

    def directory(self) -> DataFrame:
        """The directory of the cohort (the fused plan equal to joining the staging tables)."""
        return directory_from_cohort(self.cohort)

    def directory_by_join(self) -> DataFrame:
        return build_directory(self.taxonomies, self.addresses)


def staged(spark: SparkSession, root: str, code: str = NEUROLOGY_CODE) -> Staged:
    """The cohort of current records and its staging tables, as lazy plans."""
    registry = read_registry(spark, root)
    cohort = primary_specialty_cohort(registry, code)
    return Staged(registry, cohort, stage_taxonomies(cohort), stage_addresses(cohort))
