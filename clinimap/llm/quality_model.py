"""Text quality scores learned from trusted good documents and unlabelled text.

A logistic model minimises the non-negative unbiased risk: labelled good
documents stand for the good share of all text, and what unlabelled text holds
beyond them stands for the rest.  Labels of bad documents only enter the
estimate of the good share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinimap.llm.words import SPACE, flat_bytes, word_hashes

SAMPLE_ROWS = 20_000  # documents that stand for all text when the model is fitted, at most (about)
TRUSTED_ROWS = 10_000  # labelled good documents that it is fitted on, at most (about)
STEPS, RATE, DECAY = 600, 0.03, 1e-3
UPPER = np.zeros(256, dtype=bool)
UPPER[65:91] = True


def text_features(texts: list[str | None]) -> np.ndarray:
    """A row of features for each text: byte shares and statistics of words and lines.

    Null is an empty text, whose features are all 0.
    """
    data, bounds = flat_bytes(texts)
    count, sizes = len(texts), np.diff(bounds)
    owner = np.repeat(np.arange(count), sizes)
    shares = np.bincount(owner * 256 + data, minlength=count * 256).reshape(count, 256) / np.maximum(sizes, 1)[:, None]
    words, starts, of = word_hashes(data, bounds)
    n_words = np.bincount(of, minlength=count)
    letters = np.bincount(owner[~SPACE[data]], minlength=count)
    pairs = np.unique(np.stack([of.astype(np.uint64), words]), axis=1) if len(words) else np.zeros((2, 0), np.uint64)
    distinct = np.bincount(pairs[0].astype(np.int64), minlength=count)
    some = np.maximum(n_words, 1)
    lines = np.array([len(text.split("\n")) if text else 0 for text in texts])
    distinct_lines = np.array([len(set(text.split("\n"))) if text else 0 for text in texts])
    capitals = np.bincount(owner[UPPER[data]], minlength=count) / np.maximum(letters, 1)
    stats = [np.log1p(n_words), letters / some, distinct / some, distinct / np.sqrt(some), capitals,
             np.log1p(capitals * 50), (lines - distinct_lines) / np.maximum(lines, 1), np.log1p(lines / some * 20), n_words < 10]
    return np.hstack([np.log1p(shares * 200), np.stack(stats, axis=1)]).astype(np.float32)


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and offset that minimise the non-negative unbiased risk of the logistic loss.

    Where the risk of unlabelled text as bad, less that of its good share,
    falls below zero, the model has begun to learn single documents; the step
    then goes back up that part alone.
    """
    weights, offset = np.zeros(positive.shape[1]), 0.0
    moment, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, STEPS + 1):
        now = weights.astype(np.float32)
        good, rest = positive @ now + offset, unlabelled @ now + offset
        bad_risk = np.mean(np.logaddexp(0, rest)) - prior * np.mean(np.logaddexp(0, good))
        # Derivatives by the score: unlabelled as bad, positives as bad, positives as good.
        u, p, g = sigmoid(rest) / len(rest), sigmoid(good) * prior / len(good), (sigmoid(good) - 1) * prior / len(good)
        u, p = (u, g - p) if bad_risk >= 0 else (-u, p)
        slope = np.append(u.astype(np.float32) @ unlabelled + p.astype(np.float32) @ positive + DECAY * weights, u.sum() + p.sum())
        moment, square = 0.9 * moment + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        change = RATE * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, offset = weights - change[:-1], offset - change[-1]
    return weights, offset


def score_quality(docs: DataFrame, labels: DataFrame, held_out) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    ``held_out`` is a condition on doc_id; documents that meet it take no part
    in fitting.  ``labels`` has ``doc_id, quality``; null labels are left
    out.  The model is fitted in one task, on about ``TRUSTED_ROWS`` labelled
    good documents (all, if there are fewer) and ``SAMPLE_ROWS`` of any kind,
    chosen by a hash of their id; all documents are scored.  Without any labelled good
    document every score is the good share, 0.5 if that isn't known either.
    Null texts score as empty ones; repeated rows alike.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labels.where("quality is not null").where(~held_out).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    prior = known.agg(F.avg("quality")).first()[0]
    prior = 0.5 if prior is None else min(0.99, max(0.01, float(prior)))
    good = known.where("quality = 1").select("doc_id")
    among = lambda most, count: F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(min(1.0, most / max(1, count)) * (1 << 40))
    trusted = good.where(among(TRUSTED_ROWS, good.count())).withColumn("good", F.lit(True))
    sample = (rows.where(~held_out).withColumn("any", among(SAMPLE_ROWS, docs.count())).join(F.broadcast(trusted), "doc_id", "left")
              .select("text", F.coalesce("good", F.lit(False)).alias("good"), "any").where("good or any").repartition(1))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features, good, drawn = [], [], []
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch[start:start + 500]
                features.append(text_features(part.text.tolist()))
                good.append(part.good.to_numpy())
                drawn.append(part["any"].to_numpy())
        if not any(g.any() for g in good) or not any(d.any() for d in drawn):
            return
        table, good, drawn = np.vstack(features), np.concatenate(good), np.concatenate(drawn)
        mean, scale = table[drawn].mean(axis=0), table[drawn].std(axis=0) + 1e-3
        table = (table - mean) / scale
        weights, offset = fit_positive_unlabelled(table[good], table[drawn], prior)
        weights = weights / scale
        yield pd.DataFrame({"weights": [weights.tolist()], "offset": [float(offset - weights @ mean)]})

    model = sample.mapInPandas(fit, "weights array<double>, offset double").first()
    weights = np.array(model.weights) if model else None
    offset = model.offset if model else float(np.log(prior / (1 - prior)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch[start:start + 500]
                z = text_features(part.text.tolist()) @ weights + offset if model else np.full(len(part), offset)
                yield pd.DataFrame({"doc_id": part.doc_id, "score": 1 / (1 + np.exp(-np.clip(z, -30, 30)))})

    return rows.mapInPandas(score, "doc_id long, score double").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
