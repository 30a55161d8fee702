"""JSON array files: one array per group, nesting kept, readable back with a schema.

A group's array is a file of lines (``[``, one record per line with a leading
comma after the first, ``]``).  Many tasks order and serialize a group's
records; only its file is put together by one writer, which streams the lines,
so no group is ever gathered into a single in-memory value.  Files are laid out like a
partitioned table, one folder per group value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinimap.session import checkpoint_dir

_LAST_LINE = 2 ** 62


def write_json_arrays(df: DataFrame, path: str, by: Sequence[str], order: Sequence,
                      groups: DataFrame | None = None, hidden: Sequence[str] = ()) -> None:
    """Write one JSON array file per distinct value of ``by`` below ``path``.

    Records are the remaining columns as JSON objects (nulls written as
    ``null``), in ``order`` within each group.  ``groups`` may list further
    group values that get an empty array ``[]``.
    """
    by = list(by)
    fields = [c for c in df.columns if c not in by and c not in hidden]
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    checkpoint_dir(df.sparkSession)
    # Ids rise with the ranges. They are kept, as the ranges come from a sample and could differ in a second run.
    numbered = (df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
                .select(*by, record.alias("_json"), (F.monotonically_increasing_id() + 1).alias("_line")).checkpoint())
    # One row per file.
    first = numbered.groupBy(*by).agg(F.min("_line").alias("_first"))
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"f.{c}")) for c in by]
    joined = numbered.alias("n").join(F.broadcast(first.alias("f")), same)
    comma = F.when(F.col("_line") == F.col("_first"), "").otherwise(",")
    lines = joined.select(*[f"n.{c}" for c in by], "_line", F.concat(comma, "_json").alias("value"))
    keys = df.select(*by)
    if groups is not None:
        keys = keys.unionByName(groups.select(*by))
    keys = keys.distinct()
    brackets = (keys.select(*by, F.lit(0).cast("long").alias("_line"), F.lit("[").alias("value"))
                .unionByName(keys.select(*by, F.lit(_LAST_LINE).cast("long").alias("_line"),
                                         F.lit("]").alias("value"))))
    (lines.unionByName(brackets)
     .repartition(*by)
     .sortWithinPartitions(*by, "_line")
     .drop("_line")
     .write.mode("errorifexists").partitionBy(*by).text(path))


def _records(elements: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """JSON objects as rows with the columns of ``schema``, then the other columns of ``elements``; malformed ones raise an error."""
    others = [c for c in elements.columns if c != "value"]
    parsed = elements.select(F.from_json(text, schema, {"mode": "FAILFAST"}).alias("_record"), *others)
    return parsed.select(*[F.col("_record").getField(f.name).alias(f.name) for f in schema.fields], *others)


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row per array element of every file that ``write_json_arrays`` wrote below ``path``, group columns included.

    Each element has its own line, so several tasks read one large file.
    ``[]`` files give no rows; the declared schema keeps every column.
    """
    lines = spark.read.text(path).where(~F.col("value").isin("[", "]"))
    return _records(lines, F.regexp_replace("value", "^,", ""), schema)


def scan_json_nested(spark: SparkSession, paths, schema: StructType | None = None, indent: int | None = None) -> DataFrame:
    """Read JSON array files, one row per element.

    With ``indent``, the number of spaces that the file's elements are indented
    by (2 for Python's ``json.dump(rows, file, indent=2)``), files are split at
    the elements' first lines, so that several tasks read one large file; this
    needs a schema.  Without it a task parses a whole file, in any layout, and
    a missing schema is inferred in an extra pass over the files.
    """
    if indent is not None:
        if schema is None:
            raise ValueError("indented arrays are read with a declared schema")
        # No string in JSON holds a line break, so this can only begin an element.
        start = "\n" + " " * indent + "{"
        parts = spark.read.option("lineSep", start).text(paths).where(~F.col("value").rlike(r"^\s*\[\s*(\]\s*)?\z"))
        return _records(parts, F.concat(F.lit("{"), F.regexp_replace("value", r"\s*(,|\])\s*\z", "")), schema)
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def sink_json_lines(df: DataFrame, path: str) -> None:
    """Write a table as JSON Lines into a new folder (an existing one is refused, never replaced)."""
    df.write.mode("errorifexists").json(path)
