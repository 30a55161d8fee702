"""Document fingerprints by consistent weighted sampling of word shingles.

A term's weight is how often the text has it.  For each of ``SAMPLES`` samples,
gamma-distributed draws that depend only on the term and the sample pick one
term and one step of its weight.  Two texts pick the same with a probability
equal to their generalised Jaccard similarity: the sum of smaller weights over
the sum of larger ones.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinimap.llm.tokens import slices
from clinimap.llm.words import mix, shingles

SAMPLES = 128
SHINGLE = 5
TERMS_AT_ONCE = 240  # few enough to keep their draws in a core's cache

_factors = np.random.default_rng(7).integers(0, 1 << 31, (3, 2, SAMPLES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def draws(terms: np.ndarray, kind: int) -> np.ndarray:
    """32 random bits for each sample and term, which depend on the whole term."""
    bits = _factors[kind, 0] * terms.astype(np.uint32)
    bits += _factors[kind, 1] * (terms >> np.uint64(32)).astype(np.uint32)
    bits ^= bits >> np.uint32(16)
    bits *= np.uint32(0x7FEB352D)
    bits ^= bits >> np.uint32(15)
    return bits


def exponential(bits: np.ndarray) -> np.ndarray:
    """Draws from the exponential distribution, in the order of their bits."""
    return -np.log1p((bits + 0.5) * -(2.0 ** -32))


def signature(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """16 bits for each sample, from distinct terms in ascending order with weights of 1 or more; 0 without terms.

    The method draws r and c from Gamma(2, 1) and b evenly for each term and
    sample, and picks the term with the least c * exp(r * (b - step - 1)), where
    step is the whole part of log(weight) / r + b.  For a weight of 1 that value
    is itself an exponential draw, so it is drawn first.  With two more, g and
    e, the rest follows: c = value + g, r = e + log(c / value) and b = e / r.
    """
    found, best, samples = np.zeros(SAMPLES, dtype=np.uint64), np.full(SAMPLES, np.inf), np.arange(SAMPLES)
    once = weights == 1
    for part, weight in ((terms[once], None), (terms[~once], weights[~once])):
        for start in range(0, len(part), TERMS_AT_ONCE):
            some = part[start:start + TERMS_AT_ONCE]
            value = draws(some, 0)
            if weight is None:
                pick = value.argmin(axis=1)
                code, least = some[pick], exponential(value[samples, pick])
            else:
                value, e = exponential(value), exponential(draws(some, 2))
                c = value + exponential(draws(some, 1))
                r = e + np.log(c / value)
                step = np.floor((np.log(weight[start:start + TERMS_AT_ONCE]) + e) / r)
                value = c * np.exp(e - r * (step + 1))
                pick = value.argmin(axis=1)
                least = value[samples, pick]
                code = some[pick] + step[samples, pick].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            found, best = np.where(least < best, code, found), np.minimum(best, least)
    return (mix(found) >> np.uint64(48)).astype("<u2")


def signatures(texts: list[str | None]) -> list[np.ndarray]:
    """Fingerprints of whole texts; equal texts have equal ones, and so have all texts without words."""
    return [signature(*np.unique(found, return_counts=True)) for found in shingles(texts, SHINGLE)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of samples in which two fingerprints agree."""
    return float(np.mean(a == b))


def with_next(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Deal documents into ranges of doc_id, each followed by the first document of the next range.

    Returns ``bucket, after, doc_id, text``, partitioned by bucket and sorted
    from the highest doc_id down; the row with ``after`` = 1 comes last and is
    the document that follows the range's lowest.  The highest follows the
    lowest of all.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select("doc_id").approxQuantile("doc_id", [i / buckets for i in range(1, buckets)], 0.2 / buckets)
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    dealt = Bucketizer(splits=splits, inputCol="place", outputCol="bucket").transform(
        rows.withColumn("place", F.col("doc_id").cast("double"))).drop("place")
    # At most one row a bucket.
    heads = sorted((r.head, r.bucket) for r in dealt.groupBy("bucket").agg(F.max("doc_id").alias("head")).collect())
    follows = [(head, heads[(i + 1) % len(heads)][1]) for i, (head, _) in enumerate(heads)]
    table = spark.createDataFrame(follows, "head long, before double")
    places = F.array_compact(F.array(F.struct(F.col("bucket"), F.lit(0).alias("after")),
                                     F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("bucket"), F.lit(1).alias("after")))))
    return (
        dealt.join(F.broadcast(table), F.col("doc_id") == F.col("head"), "left")
        .select(F.explode(places).alias("at"), "doc_id", "text").select("at.*", "doc_id", "text")
        .repartition("bucket").sortWithinPartitions("bucket", "after", F.desc("doc_id"), "text")
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited text, and compare them.

    The edited text is the document with its last ``n_chars // 2`` code points
    replaced by the first as many, or all, of the next document in descending
    order of doc_id (after the last comes the first).  Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``.  Null texts are empty.  Repeated doc_ids follow one another in
    order of their text.  An empty table gives no rows.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # bucket, doc_id, text and fingerprint of the row before, while its next is to come
        for batch in batches:
            texts = [text or "" for text in batch.text]
            for start, stop in slices(texts, 500_000):
                found, out, edited = signatures(texts[start:stop]), [], []
                for bucket, after, doc, text, own in zip(batch.bucket[start:stop], batch.after[start:stop],
                                                         batch.doc_id[start:stop], texts[start:stop], found, strict=True):
                    if last and last[0] == bucket:
                        _, before, old, sign = last
                        half = len(old) // 2
                        edited.append(old[:len(old) - half] + text[:half])
                        out.append((before, len(old), sign, likeness(sign, own)))
                    last = None if after else (bucket, doc, text, own)
                other = signatures(edited)
                yield pd.DataFrame({
                    "doc_id": [o[0] for o in out], "n_chars": [o[1] for o in out],
                    "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
                    "fingerprint": [base64.b64encode(o[2]).decode() for o in out],
                    "edited_fingerprint": [base64.b64encode(e).decode() for e in other],
                    "near_edited": [likeness(o[2], e) for o, e in zip(out, other, strict=True)],
                    "near_next": [o[3] for o in out]})

    return with_next(docs).mapInPandas(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                                "edited_fingerprint string, near_edited double, near_next double")
