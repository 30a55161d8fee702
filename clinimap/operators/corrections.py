"""Spelling suggestions: an edit-distance join over an index of deletion variants.

If two texts are at most k insertions, deletions and replacements apart, then
deleting up to k characters from the beginnings of both can make them equal.
So an equi-join on such variants finds every pair that is near enough, and the
exact distance is computed for those only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGINNING = 12  # characters that variants are made from
MOST_EDITS = 2


def allowed_edits(text: str) -> Column:
    """Edits that a suggestion may be away: none for up to two characters, one up to five, else two."""
    length = F.char_length(text)
    return F.when(length <= 2, 0).when(length <= 5, 1).otherwise(MOST_EDITS)


def _without_one(texts: Column) -> Column:
    """Every text of an array with each of its characters left out."""
    shorter = lambda s: F.transform(F.sequence(F.lit(1), F.char_length(s)), lambda i: F.concat(
        F.substring(s, 1, i - 1), F.substring(s, i + 1, BEGINNING)))
    return F.array_distinct(F.flatten(F.transform(F.filter(texts, lambda s: s != ""), shorter)))


def deletion_variants(text: str, edits: Column) -> Column:
    """The text's beginning with up to ``edits`` (at most two) characters left out."""
    whole = F.array(F.substring(text, 1, BEGINNING))
    one = _without_one(whole)
    none = F.array().cast("array<string>")
    return F.array_distinct(F.concat(whole, F.when(edits >= 1, one).otherwise(none), F.when(edits >= 2, _without_one(one)).otherwise(none)))


def suggest_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Each ``text`` with its nearest term as ``suggestion`` and its distance ``edits``; null if none is near enough.

    ``terms`` has distinct ``term`` and ``rows``; of equally near terms the
    one with most rows is taken, then the least by bytes.  A variant that very
    many terms share is split by Spark as a skewed join key.
    """
    index = terms.select("term", "rows", F.explode(deletion_variants("term", F.lit(MOST_EDITS))).alias("variant"))
    asked = texts.select("text", allowed_edits("text").alias("allowed")).select(
        "text", "allowed", F.explode(deletion_variants("text", F.col("allowed"))).alias("variant"))
    near = F.abs(F.char_length("text") - F.char_length("term")) <= F.col("allowed")
    met = asked.join(index, "variant").where(near).select("text", "allowed", "term", "rows").distinct()
    measured = met.withColumn("edits", F.levenshtein("text", "term")).where("edits <= allowed")
    best = measured.groupBy("text").agg(F.min(F.struct("edits", (-F.col("rows")).alias("rows"), "term")).alias("best"))
    return texts.join(best, "text", "left").select(*texts.columns, F.col("best.term").alias("suggestion"), F.col("best.edits").alias("edits"))


def directory_terms(directory: DataFrame, normalize) -> DataFrame:
    """Distinct names and cities of the directory with the number of rows that hold each."""
    held = F.array_distinct(F.array(*[normalize(c) for c in ("first_name", "last_name", "name", "city")]))
    return (directory.select(F.explode(held).alias("term")).where("term != ''")
            .groupBy("term").agg(F.count("*").alias("rows")))
