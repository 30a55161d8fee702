"""Eigenvalues and eigenvectors of an integer covariance matrix from its exact characteristic polynomial.

The polynomial is found modulo many primes, each in a task of its own, and put
together by the Chinese remainder theorem.  Its roots are all real, so the sign
changes of the polynomial moved by t count the roots above t exactly, repeated
ones included; halving intervals by that count isolates them.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import prod

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

FRACTION = 96  # bits after the point that roots are sought with
PRECISION = 100  # leading bits of a root that are settled
SAME = 50  # roots that agree in so many bits share their eigenvectors' space
DIGITS = 90  # decimal digits that eigenvectors are computed with


def _is_prime(n: int) -> bool:
    """For odd n below 3.2e9."""
    halvings = ((n - 1) & (1 - n)).bit_length() - 1
    for base in (2, 3, 5, 7):
        power = pow(base, n >> halvings, n)
        if power not in (1, n - 1) and all((power := power * power % n) != n - 1 for _ in range(halvings - 1)):
            return False
    return True


def primes_for(bound: int) -> list[int]:
    """Primes below 2**31, largest first, whose product exceeds ``bound``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(square: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - square) modulo the prime p < 2**31, lowest first, by reduction to Hessenberg form."""
    h = np.array(square % p, dtype=np.int64)
    size = len(h)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        swap = [k + 1, k + 1 + below[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(axis=1)) % p
    # leading[k] belongs to the first k rows and columns.
    leading = np.zeros((size + 1, size + 1), dtype=np.int64)
    leading[0, 0] = 1
    for k in range(size):
        weights, chain = [int(h[k, k])], 1
        for m in range(k - 1, -1, -1):
            chain = chain * int(h[m + 1, m]) % p
            weights.append(int(h[m, k]) * chain % p)
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (np.array(weights)[:, None] * leading[k::-1] % p).sum(axis=0)) % p
    return leading[size].tolist()


def characteristic_polynomial(spark: SparkSession, square: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - square), lowest first, for a covariance matrix of Python integers."""
    size = len(square)
    # No coefficient exceeds the product of (1 + root), nor that the product for equal roots.
    primes = primes_for(2 * (int(square.trace()) // size + 2) ** size)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(residues=[polynomial_modulo(square, p) for p in batch.prime.tolist()])

    rows = (spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), 32), "prime")
            .mapInPandas(run, "prime long, residues array<long>").collect())
    whole = prod(primes)
    parts = [(row.residues, whole // row.prime * pow(whole // row.prime, -1, row.prime)) for row in rows]
    found = [sum(residues[k] * unit for residues, unit in parts) % whole for k in range(size + 1)]
    return [c - whole if 2 * c > whole else c for c in found]


def _roots_above(polynomial: list[int], t: int) -> int:
    """How many roots exceed t, if all roots are real: the sign changes of polynomial(x + t)."""
    moved = list(polynomial)
    for low in range(len(moved) - 1):
        for k in range(len(moved) - 2, low - 1, -1):
            moved[k] += t * moved[k + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The largest positive roots, falling, repeated ones as often as they occur; all roots must be real and none negative."""
    size = len(polynomial) - 1
    scaled = [c << FRACTION * (size - k) for k, c in enumerate(polynomial)]
    # Every root lies below the sum of all.
    above = {0: _roots_above(scaled, 0), 1 - scaled[size - 1]: 0}

    def roots_above(t: int, low: int, high: int) -> int:
        if above[low] - above[high] > 1:
            return _roots_above(scaled, t)
        value = 0  # with one root between them, the sign at t tells on which side it lies
        for c in reversed(scaled):
            value = value * t + c
        return above[low] if value and (value < 0) == (above[low] % 2 == 1) else above[high]

    found = []
    for k in range(1, min(count, above[0]) + 1):
        low, high = max(t for t in above if above[t] >= k), min(t for t in above if above[t] < k)
        while high - low > max(1, low >> PRECISION):
            t = (low + high) // 2
            above[t] = roots_above(t, low, high)
            low, high = (t, high) if above[t] >= k else (low, t)
        with localcontext(prec=DIGITS):
            found.append(Decimal(low + high) / (2 << FRACTION))
    return found


def _solver(square: list[list[Decimal]]):
    """Solve for right sides by elimination with row swaps; a vanishing pivot counts as a tiny one."""
    size, rows, steps = len(square), [list(row) for row in square], []
    tiny = max(abs(x) for row in rows for x in row) * Decimal(10) ** (10 - DIGITS)
    for k in range(size):
        at = max(range(k, size), key=lambda i: abs(rows[i][k]))
        rows[k], rows[at] = rows[at], rows[k]
        top = rows[k]
        if abs(top[k]) < tiny:
            top[k] = tiny
        factors = []
        for i in range(k + 1, size):
            factor = rows[i][k] / top[k]
            factors.append(factor)
            if factor:
                rows[i][k + 1:] = [x - factor * y for x, y in zip(rows[i][k + 1:], top[k + 1:], strict=True)]
        steps.append((at, factors))

    def solve(right: list[Decimal]) -> list[Decimal]:
        x = list(right)
        for k, (at, factors) in enumerate(steps):
            x[k], x[at] = x[at], x[k]
            for i, factor in enumerate(factors, k + 1):
                x[i] -= factor * x[k]
        for k in range(size - 1, -1, -1):
            x[k] = (x[k] - sum(a * b for a, b in zip(rows[k][k + 1:], x[k + 1:], strict=True))) / rows[k][k]
        return x

    return solve


def eigenvectors(square: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """A unit vector for each root as columns, by inverse iteration in the null space; equal roots get orthogonal ones.

    The entry of largest size is positive.
    """
    draw, found = random.Random(1), []
    with localcontext(prec=DIGITS):
        entries = [[Decimal(x) for x in row] for row in square.tolist()]
        first = None
        for k, root in enumerate(roots):
            if first is None or roots[first] - root > root / (1 << SAME):
                first = k
                solve = _solver([[x - root if i == j else x for j, x in enumerate(row)] for i, row in enumerate(entries)])
            vector = [Decimal(draw.randint(-1000, 1000)) for _ in entries]
            for _ in range(4):
                for other in found[first:]:
                    shared = sum(a * b for a, b in zip(vector, other, strict=True))
                    vector = [a - shared * b for a, b in zip(vector, other, strict=True)]
                vector = solve(vector)
                length = sum(a * a for a in vector).sqrt()
                vector = [a / length for a in vector]
            for other in found[first:]:
                shared = sum(a * b for a, b in zip(vector, other, strict=True))
                vector = [a - shared * b for a, b in zip(vector, other, strict=True)]
            length = sum(a * a for a in vector).sqrt().copy_sign(max(vector, key=abs))
            found.append([a / length for a in vector])
    return np.array(found, dtype=np.float64).T
