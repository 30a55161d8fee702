"""Corpus operators against plain Python versions on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from corpus import SCHEMA, WORD
from pyspark.sql import functions as F

from clinimap.llm import (
    fingerprints,
    mixing,
    packing,
    quality_model,
    quality_rules,
    rans,
    repeats,
    sharding,
    shingle_join,
    token_archive,
    warc,
)
from clinimap.llm.storage import new_folder
from clinimap.llm.tokens import Encoder, tokenizer_file


@pytest.fixture(scope="module")
def ids(docs):
    """Each text's ids from the tokenizer itself."""
    tokenizer = Encoder(tokenizer_file()).tokenizer
    return [found.ids for found in tokenizer.encode_batch([text or "" for _, text in docs], add_special_tokens=False)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert token_archive.read_tokens(spark, token_archive.write_tokens(none, tokenizer_file())).count() == 0
    for result in (shingle_join.near_duplicates(none), quality_rules.judge_documents(none), sharding.shard_documents(none),
                   packing.pack_documents(none, tokenizer_file()), repeats.remove_repeats(none), mixing.mix_sources(none),
                   quality_model.score_quality(none, labels, F.lit(False)), fingerprints.fingerprint_documents(none)):
        assert result.count() == 0


def test_rans_blocks_round_trip_and_decode_from_checkpoints():
    draw = np.random.default_rng(1)
    for count in (1, 63, 5000, 700_000):
        ids = np.minimum(draw.zipf(1.3, count), 50_000).astype(np.uint32)
        table = rans.FrequencyTable.from_bytes(rans.FrequencyTable.of(ids).to_bytes())
        block = rans.encode_block(ids, table)
        assert np.array_equal(rans.decode_block(block, table), ids)
    step = rans.CHECK_STEPS * rans.LANES
    assert np.array_equal(rans.decode_block(block, table, 1, 2), ids[step:])
    half = len(block) // 2
    damaged = block[:half] + bytes([block[half] ^ 1]) + block[half + 1:]
    with pytest.raises(ValueError, match="checksum"):
        rans.decode_block(damaged, table)


def test_token_archive(spark, docs, table, ids):
    found = token_archive.read_tokens(spark, token_archive.write_tokens(table, tokenizer_file())).collect()
    start, want = 0, {}
    for (doc, _), own in zip(docs, ids, strict=True):
        want[doc] = (start, np.array([*own, 0], dtype="<u4").tobytes())
        start += len(own) + 1
    assert {r.doc_id: (r.start, bytes(r.ids)) for r in found} == want


def test_packing(docs, table, ids):
    rows = packing.pack_documents(table, tokenizer_file(), capacity=256).collect()
    pieces = defaultdict(dict)
    for r in rows:
        pieces[r.doc_id][r.piece] = r
    for (doc, _), own in zip(docs, ids, strict=True):
        own, at = [*own, 2], 0
        for k in range(len(pieces[doc])):
            r = pieces[doc][k]
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(np.array(own[at:at + r.length], dtype="<u4").tobytes()))
            assert k == 0 or r.length == 256
            at += r.length
        assert at == len(own)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == [0, *np.cumsum([n for _, n in placed])[:-1]]
        assert sum(n for _, n in placed) <= 256
    assert len(sequences) <= sum(r.length for r in rows) / 256 * 1.05 + 1


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(docs, table, monkeypatch, size, percent):
    sets = []
    for _, text in docs:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    want = {doc: (len(sets[doc]), group[doc]) for doc, _ in docs}
    for most in (4096, 2):  # with 2, clusters are dealt to several tasks
        monkeypatch.setattr(shingle_join, "CLUSTER_SETS", most)
        found = shingle_join.near_duplicates(table, size=size, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert len(set(group)) < len(docs) - 6


def test_large_clusters_hold_one_shard_at_a_time(spark, monkeypatch):
    # Made-up pages of one template: alike, but linked only where a page has a near copy.
    held = []

    class Index(shingle_join.ShingleIndex):
        def __init__(self, sets, percent):
            held.append(len(sets))
            super().__init__(sets, percent)

    monkeypatch.setattr(shingle_join, "ShingleIndex", Index)
    template = np.arange(1, 86, dtype=np.uint64)
    sets = [np.append(template, np.arange(15, dtype=np.uint64) + np.uint64(1000 + 100 * (i // 2 if i < 20 else i))) for i in range(200)]
    folder = tmp_shards(spark, sets, 10)
    pairs = [(0, shard, other) for shard in range(10) for other in range(10) if shard != other]
    batches = iter([pd.DataFrame(pairs, columns=["cluster", "shard", "other"])])
    links = {tuple(sorted(link)) for part in shingle_join._links_between_shards(folder, 80)(batches) for link in part.itertuples(index=False, name=None)}
    assert links == {(i, i + 1) for i in range(0, 20, 2)}
    assert max(held) == 20


def test_dense_shards_give_fewer_links_than_sets(spark):
    # Made-up near copies: each is linked with every other.
    sets = [np.append(np.arange(1, 50, dtype=np.uint64), np.uint64(100 + i)) for i in range(300)]
    batches = iter([pd.DataFrame([(0, 1, 0)], columns=["cluster", "shard", "other"])])
    links = pd.concat(shingle_join._links_between_shards(tmp_shards(spark, sets, 2), 90)(batches))
    groups = shingle_join.Groups()
    assert sum(groups.join(a, b) for a, b in links.itertuples(index=False)) == len(links) == 299


def tmp_shards(spark, sets, shards):
    """Write sets by number to a table of one cluster; all lie apart."""
    folder = new_folder(spark, "made-up-shards")
    rows = [(0, i % shards, i, True, i, items.tobytes()) for i, items in enumerate(sets)]
    spark.createDataFrame(rows, "cluster long, shard long, name long, apart boolean, root long, items binary").write.partitionBy("cluster", "shard").parquet(folder)
    return folder


def test_remove_repeats(docs, table):
    counts = Counter(data[p:p + 200] for data in ((text or "").encode() for _, text in docs) for p in range(len(data) - 199))
    want = {}
    for doc, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for p in range(len(data) - 199):
            if counts[data[p:p + 200]] > 1:
                gone[p:p + 200] = True
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        want[doc] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore"), f"s{doc % 4}" if doc % 5 else None)
    found = repeats.remove_repeats(table, with_text=True, carry=("source",)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, r.kept_text, r.source) for r in found} == want


def test_quality_rules(docs, table):
    for r in quality_rules.judge_documents(table).collect():
        text = docs[r.doc_id][1] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_outliers_are_rejected_and_ordinary_documents_kept(spark):
    # Made-up texts: every 25th is full of symbols.
    words = [f"w{i}" for i in range(900)]
    rows = [(i, " ".join(w + ("&&&" if i % 25 == 0 else "") for w in words[i % 300:i % 300 + 40 + i % 90])) for i in range(500)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("web")})
    kept = {r.doc_id for r in quality_rules.judge_documents(table).where("kept").collect()}
    assert kept == {i for i in range(500) if i % 25}


def test_outliers_are_found_where_they_make_up_two_fifths(spark):
    # Made-up texts: the junk is full of symbols and alike.
    words = [f"w{i}" for i in range(900)]
    rows = [(i, " ".join(w + ("&&&" if i % 5 < 2 else "") for w in words[i % 300:i % 300 + 40 + i % 90])) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("web")})
    kept = {r.doc_id for r in quality_rules.judge_documents(table).where("kept").collect()}
    assert kept == {i for i in range(1000) if i % 5 >= 2}


def test_sharding(docs, table):
    rows = sharding.shard_documents(table, shards=3).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        doc: (len((text or "").encode()) + 8, zlib.crc32((text or "").encode())) for doc, text in docs}
    shards = defaultdict(set)
    for r in rows:
        shards[docs[r.doc_id][1] or ""].add(r.shard)
    assert all(len(found) == 1 for found in shards.values())
    for shard in range(3):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert sharding.longest_first([("a", 5), ("b", 4), ("c", 3), ("d", 3)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_mixing(docs, table):
    rows = mixing.mix_sources(table).collect()
    again = {r.doc_id: r.taken for r in mixing.mix_sources(table.repartition(3)).collect()}
    assert {r.doc_id: r.taken for r in rows} == again
    assert all(r["size"] == len(WORD.findall(docs[r.doc_id][1] or "")) and r.taken <= 2 * r["size"] for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert mixing.source_targets({"b": 10, "a": 100, None: 90}) == pytest.approx({"a": 168, "b": 20, None: 112})


def test_mixed_sources_meet_their_targets(spark):
    # Made-up sources; one has a document as long as many others, one is small.
    draw = np.random.default_rng(2)
    sizes = [("a", int(n)) for n in draw.integers(20, 200, 300)] + [("b", 4000)] + [("b", int(n)) for n in draw.integers(20, 200, 60)] + [("c", 50), ("c", 70)]
    rows = [(i, source, "w " * size) for i, (source, size) in enumerate(sizes)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).toPandas()
    middle = found.groupby("source")["size"].median()
    gap = (found.groupby("source").taken.sum() - found.groupby("source").target.first()).abs()
    assert (gap <= middle).all() and gap["a"] <= 1 and gap["b"] <= 1


def test_nearest_sum():
    for sizes, want in [([], 0), ([0, 5], 4.2), ([3, 5, 9], 10.6), ([3, 5, 9], 0.1), ([7], 3.4), ([2, 2, 2], 100)]:
        sums = [sum(s for k, s in enumerate(sizes) if i >> k & 1) for i in range(2 ** len(sizes))]
        taken = mixing.nearest_sum(sizes, want)
        assert abs(sum(s * x for s, x in zip(sizes, taken, strict=True)) - want) == min(abs(t - want) for t in sums)


def test_fingerprints(docs, table):
    texts = [text or "" for _, text in reversed(docs)]
    rows = sorted(fingerprints.fingerprint_documents(table).collect(), key=lambda r: -r.doc_id)
    edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:] + texts[:1], strict=True)]
    assert [(r.n_chars, r.edited_sha256) for r in rows] == [
        (len(t), hashlib.sha256(e.encode()).hexdigest()) for t, e in zip(texts, edited, strict=True)]

    def bag(text):
        words = WORD.findall(text)
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4)) or Counter([tuple(words)] if words else [])

    gaps = []
    for r, text, other in zip(rows, texts, edited, strict=True):
        a, b = bag(text), bag(other)
        gaps.append(r.near_edited - (sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0))
    assert abs(np.mean(gaps)) < 0.02 and np.max(np.abs(gaps)) < 0.25


def test_fingerprints_of_long_texts_with_uneven_weights():
    # Made-up texts of 120,000 words: a passage three times, the rest is each text's own.
    gaps = []
    for k in range(4):
        passage = " ".join(f"p{k}-{i}" for i in range(10_000))
        texts = [" ".join([passage] * 3 + [f"{name}{k}-{i}" for i in range(90_000)]) for name in "ab"]
        gaps.append(fingerprints.likeness(*fingerprints.signatures(texts)) - 3 / 21)
    assert abs(np.mean(gaps)) < 0.06


def test_quality_scores(spark):
    # Made-up texts: a third shout, the rest are plain; good ones are labelled 1.
    rows = [(i, " ".join(f"word{(i * k) % 97}" for k in range(1, 60))) for i in range(900)]
    rows = [(i, text.upper() + "!!" if i % 3 == 0 else text) for i, text in rows] + [(900, None), (901, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 900, 2)] + [(901, None)], "doc_id long, quality int")
    found = quality_model.score_quality(table, labels, F.col("doc_id") % 5 == 0).collect()
    held = [r for r in found if r.held_out and r.doc_id < 900]
    assert len(found) == 902 and all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in held]) > 0.95


def test_few_trusted_documents_all_count(spark, monkeypatch):
    # Made-up texts as above; only 60 are labelled, and fewer documents stand for all text.
    monkeypatch.setattr(quality_model, "SAMPLE_ROWS", 300)
    text = lambda i: " ".join(f"word{(i * k) % 97}" for k in range(1, 60))
    table = spark.createDataFrame([(i, text(i).upper() + "!!" if i % 3 == 0 else text(i)) for i in range(3000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 3000, 50)], "doc_id long, quality int")
    found = quality_model.score_quality(table, labels, F.lit(False)).collect()
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in found]) > 0.95


def test_web_archives(spark):
    # Made-up pages, with copies, an empty and a missing one.
    pages = [(i, f"http://example.org/{i}\r\nX: y", f"<p>{'ü' * (i % 7)}</p>" * (1 + 9000 * (i == 3))) for i in range(30)]
    pages += [(40, None, None), (41, "u", "")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, holder string").repartition(3)
    last = {}
    for page, _, html in pages:
        last[html or ""] = page
    want = {}
    for page, _, html in pages:
        data, holder = (html or "").encode(), last[html or ""]
        want[page] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), None if holder == page else holder, data if holder == page else None)
    rows = warc.read_archives(spark, warc.write_archives(table)).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in rows} == want
    members = warc.record_member(1, "u", b"abc", None) + warc.record_member(2, "u", b"abc", 1)
    assert [r[0] for r in warc.read_records(io.BytesIO(members))] == [1, 2]
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(members[:-5])))


def test_encoder_keeps_a_bounded_number_of_pieces():
    own = Encoder(tokenizer_file())
    for start in range(0, 600_000, 50_000):
        own.encode([" ".join(f"w{i}" for i in range(start, start + 50_000))])
    assert len(own.cache) < 500_000
