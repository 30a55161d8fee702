"""Whitening, vector codes and URL rules against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinimap.llm import characteristic, url_rules, vector_codes, whitening

VECTORS = "vec_id long, embedding array<float>, label int, n long, code string"


def vectors(width: int = 32, count: int = 300) -> list[tuple]:
    """Random vectors along a few directions, with repeated rows, ties, nulls and entries that aren't finite."""
    draw = np.random.default_rng(3)
    found = draw.normal(size=(count, 10)) @ draw.normal(size=(10, width)) / 8 + draw.normal(size=(count, width)) / 50
    rows = [(i, v, i % 5 if i % 7 else None) for i, v in enumerate(found.astype(np.float32).tolist())]
    rows += [rows[3], rows[3], (900, rows[5][1], 2), (7, rows[8][1], None)]
    odd = [(901, None, 1), (902, [None] * width, 1), (903, [nan] * width, 1), (904, [1.0] * (width - 1) + [-inf], 1), (905, [1.0], 1), (906, [], 1)]
    return [(i, v, label, -1, "x") for i, v, label in rows + odd]


def sound(rows: list[tuple], width: int = 32) -> list[tuple]:
    return [row for row in rows if row[1] and len(row[1]) == width and all(x is not None and abs(x) < inf for x in row[1])]


def test_characteristic_polynomial_and_repeated_roots(spark):
    square = np.array([[2, 1, 0, 0], [1, 2, 0, 0], [0, 0, 3, 0], [0, 0, 0, 0]], dtype=object)
    polynomial = characteristic.characteristic_polynomial(spark, square)
    assert polynomial == [0, -9, 15, -7, 1]  # x (x - 1) (x - 3)**2
    roots = characteristic.largest_roots(polynomial, 8)
    assert [round(float(root), 20) for root in roots] == [3, 3, 1]
    found = characteristic.eigenvectors(square, roots)
    assert np.allclose(found.T @ found, np.eye(3), atol=1e-15)
    assert np.allclose(square.astype(float) @ found, found * [3, 3, 1], atol=1e-14)


def test_whitened_vectors_match_an_eigendecomposition(spark):
    rows = vectors()
    x = np.array([[floor(1024 * c) + 100000 for c in row[1]] for row in sound(rows)])
    n, values, axes = len(x), *np.linalg.eigh(np.cov(x.T, bias=True))
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(4)).toPandas()
    assert len(got) == 8 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    deviation = {row[0]: sum((n * int(a) - int(b)) ** 2 for a, b in zip(v, x.sum(axis=0), strict=True)) for row, v in zip(sound(rows), x, strict=True) if row[0] != 7}
    for k in range(1, 9):
        part = got[got.component == k]
        expected = (x - x.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        assert np.allclose(np.sort(np.abs(part.whitened)), np.sort(np.abs(expected)), atol=1e-9)
        assert np.allclose(part.explained, values[-k] / values.sum())
        assert all(deviation[i] == d for i, d in zip(part.vec_id, part.deviation, strict=True) if i != 7)


def test_whitening_without_variance_gives_no_rows(spark):
    for rows in ([], [(1, [1.0, 2.0], 0, 0, "")], [(i, [1.0, 2.0], 0, 0, "") for i in range(3)], [(1, None, 0, 0, "")]):
        assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], 0, 0, "") for i in range(3)], VECTORS)).collect()
    assert {row.component for row in line} == {1} and all(row.explained == 1 for row in line)


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list, str]:
    """Every part compared with every entry."""
    cut = [[tuple(floor(256 * x) for x in v[p * len(v) // parts:(p + 1) * len(v) // parts]) for p in range(parts)] for _, v, *_ in rows]
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0], cut[i]))[:entries]
    books = [[cut[i][p] for i in first] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for turn in range(rounds + 1):
        codes = [[min((apart(v[p], e), k) for k, e in enumerate(books[p])) for p in range(parts)] for v in cut]
        if turn < rounds:
            for p in range(parts):
                held = defaultdict(list)
                for v, code in zip(cut, codes, strict=True):
                    held[code[p][1]].append(v[p])
                for k, members in held.items():
                    books[p][k] = tuple(sum(column) // len(members) for column in zip(*members, strict=True))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return [("".join(f"{k:02x}" for _, k in code), sum(d for d, _ in code)) for code in codes], hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("entries", [64, 5])
def test_vector_codes_equal_plain_k_means(spark, entries):
    rows = vectors()
    kept = sound(rows)
    codes, digest = plain_codes(kept, 16, entries, 2)
    by_label = defaultdict(int)
    for row, (_, error) in zip(kept, codes, strict=True):
        by_label[row[2]] += error
    got = vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS).repartition(4), entries=entries).collect()
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in got) == sorted(
        (row[0], code, error, by_label[row[2]]) for row, (code, error) in zip(kept, codes, strict=True))
    assert {r.codebooks_sha256 for r in got} == {digest}


def test_vector_codes_of_odd_tables(spark):
    assert vector_codes.encode_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.encode_vectors(spark.createDataFrame([(1, [1.0] * 17, 0, 0, "")], VECTORS))


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"),
         ("block", "shop.net", "/a"), ("allow", "shop.net", "/a"), ("allow", "b.example.com", "/"), ("block", "org", ""), (None, "org", "/x")]
URLS = [None, "", "no scheme/com/", "http://a.com/", "http://a.com", "https://EXAMPLE.com/en/x", "http://m.example.com/en", "http://www.example.com/en/?q=/es/",
        "http://x.www.example.com/en/", "http://notexample.com/en/", "http://a.net/es/b#c", "http://net/es/", "http://a.net/ES/", "ftp://shop.net/abc",
        "http://b.example.com/en/", "http://com:80/", "://a.org?x", "http://é.org/\n/y?z", "http://a.b://c.com/", "http:///en/", "http://a.com/" + "x/" * 20000]


def plain_verdict(url: str | None) -> tuple:
    rest = url.partition("://")[2] if url and "://" in url else ""
    rest = rest.split("#")[0].split("?")[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [(len(h + p), len(h), v == "block", h + p, v) for v, h, p in RULES
            if v and (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule, verdict = max(fits)[3:] if fits else (None, "allow")
    return host, path, rule, verdict


def test_url_rules_equal_a_comparison_with_every_rule(spark):
    rows = [(i, url, "taken", "x") for i, url in enumerate(URLS)] + [(3, URLS[3], "", ""), (None, URLS[5], "", ""), (None, None, "", ""), (None, None, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, entries string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    got = [tuple(row) for row in url_rules.judge_urls(pages, rules).collect()]
    assert sorted(got, key=repr) == sorted([(row[0], *plain_verdict(row[1])) for row in rows], key=repr)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {row.verdict for row in url_rules.judge_urls(pages, rules.limit(0), otherwise="block").collect()} == {"block"}


def test_url_rules_run_no_python(spark):
    pages = spark.range(3).select(F.col("id").alias("page_id"), F.lit("http://a.com/").alias("url"))
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    plan = url_rules.judge_urls(pages, rules)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
