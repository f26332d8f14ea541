"""Eigenvalues and eigenvectors of a scatter matrix of integers.

The characteristic polynomial is found exactly: modulo many primes the matrix
is brought to Hessenberg form, which gives the polynomial's coefficients, and
Chinese remaindering joins them.  All its roots are real and none is negative,
so sign changes count the roots above any number, however close they lie and
however often one repeats.  The matrix has one row per vector dimension; its
size doesn't grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from itertools import pairwise
from math import prod

import numpy as np

# Roots are found to within the trace over two to this power.
ROOT_BITS = 110
_GUARD_DIGITS = 50


def _primes() -> Iterator[int]:
    """Primes below 2**31, largest first."""
    for p in range(2**31 - 1, 2, -2):
        twos = (p - 1) & (1 - p)
        # These bases tell all primes below 3,215,031,751.
        if all(pow(a, (p - 1) // twos, p) == 1 or any(pow(a, (p - 1) >> i, p) == p - 1 for i in range(1, twos.bit_length()))
               for a in (2, 3, 5, 7)):
            yield p


def _hessenberg(a: np.ndarray, p: np.ndarray) -> None:
    """Bring each of the stacked matrices ``a``, modulo its own prime, to
    Hessenberg form in place, by changes of basis."""
    each = np.arange(len(p))
    for k in range(a.shape[1] - 2):
        pivot = k + 1 + np.argmax(a[:, k + 1:, k] != 0, axis=1)
        a[each, k + 1], a[each, pivot] = a[each, pivot], a[each, k + 1]
        a[each, :, k + 1], a[each, :, pivot] = a[each, :, pivot], a[each, :, k + 1]
        inverse = np.array([pow(x, -1, q) if x else 0 for x, q in zip(a[:, k + 1, k].tolist(), p.tolist())])
        factor = a[:, k + 2:, k] * inverse[:, None] % p[:, None]
        a[:, k + 2:] = (a[:, k + 2:] - factor[:, :, None] * a[:, None, k + 1] % p[:, None, None]) % p[:, None, None]
        moved = (a[:, :, k + 2:] * factor[:, None] % p[:, None, None]).sum(axis=2)
        a[:, :, k + 1] = (a[:, :, k + 1] + moved) % p[:, None]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """The coefficients, highest power first, for a symmetric matrix of
    integers without negative eigenvalues."""
    size, trace = len(matrix), int(matrix.trace())
    # The coefficients' absolute values add up to the product of all 1 + eigenvalue.
    bound, primes, source = 2 * (2 + trace // size) ** size, [], _primes()
    while prod(primes) <= bound:
        primes.append(next(source))
    p = np.array(primes)
    a = np.stack([(matrix % q).astype(np.int64) for q in primes])
    _hessenberg(a, p)
    found = np.zeros((size + 1, len(p), size + 1), np.int64)
    found[0, :, 0] = 1
    for k in range(size):
        found[k + 1, :, 1:] = found[k, :, :-1]
        below = np.ones(len(p), np.int64)
        for i in range(k, -1, -1):
            weight = a[:, i, k] * below % p
            found[k + 1] = (found[k + 1] - found[i] * weight[:, None]) % p[:, None]
            if i:
                below = below * a[:, i, i - 1] % p
    whole = prod(primes)
    parts = [whole // q * pow(whole // q, -1, q) for q in primes]
    joined = [sum(r * part for r, part in zip(column, parts)) % whole for column in found[size].T.tolist()]
    return [c - whole if 2 * c > whole else c for c in reversed(joined)]


def _roots_above(polynomial: list[int], x: int) -> int:
    """How many roots exceed ``x``: the sign changes of the polynomial moved
    there, exact where all roots are real."""
    moved = list(polynomial)
    for last in range(len(moved) - 1, 0, -1):
        for i in range(1, last + 1):
            moved[i] += x * moved[i - 1]
    return sum((a < 0) != (b < 0) for a, b in pairwise(c for c in moved if c))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """Up to ``count`` positive roots, largest first, each as often as it
    repeats, of a polynomial whose roots are all real and not negative."""
    total = -polynomial[1]
    bits = max(0, ROOT_BITS - total.bit_length())
    scaled = [c << bits * i for i, c in enumerate(polynomial)]

    def exceeds(x: int, above: int) -> bool:
        """Whether a single root that is followed by ``above`` larger ones exceeds ``x``."""
        value = 0
        for c in scaled:
            value = value * x + c
        return value != 0 and (value < 0) == (above % 2 == 0)

    roots: list[int] = []
    open_ = [(0, total << bits, _roots_above(scaled, 0), 0)]
    while open_ and len(roots) < count:
        low, high, over_low, over_high = open_.pop()
        if over_low == over_high:
            continue
        if over_low - over_high == 1:
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (middle, high) if exceeds(middle, over_high) else (low, middle)
        if high - low <= 1:
            roots += [high] * (over_low - over_high)
            continue
        middle = (low + high) // 2
        over = _roots_above(scaled, middle)
        open_ += [(low, middle, over_low, over), (middle, high, over, over_high)]
    with localcontext(prec=ROOT_BITS):
        return [Decimal(r) / (1 << bits) for r in roots[:count]]


def eigenvectors(matrix: np.ndarray, values: list[Decimal]) -> np.ndarray:
    """A unit eigenvector for each of ``values``; those of a repeated value
    are at right angles.  The largest entry of each is positive."""
    exact = np.vectorize(Decimal, otypes=[object])(matrix)
    found: list[np.ndarray] = []
    with localcontext(prec=_GUARD_DIGITS + len(str(matrix.trace()))):
        for number, value in enumerate(values):
            if number == 0 or value != values[number - 1]:
                solve, same = _inverse(exact - value * np.eye(len(matrix), dtype=int)), []
            vector = np.array([Decimal(x) for x in np.random.default_rng(number).standard_normal(len(matrix))])
            for _ in range(3):
                vector = solve(vector)
                for other in same:
                    vector = vector - other * (vector @ other)
                vector = vector / (vector @ vector).sqrt()
            same.append(vector)
            found.append(vector if max(vector) >= -min(vector) else -vector)
    return np.array(found, dtype=np.float64).reshape(len(values), len(matrix))


def _inverse(a: np.ndarray):
    """A function that solves ``a @ x = b``; a pivot of zero counts as tiny."""
    size, order = len(a), np.arange(len(a))
    tiny = Decimal(10) ** -_GUARD_DIGITS
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1:, k] /= a[k, k]
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])

    def solve(b: np.ndarray) -> np.ndarray:
        x = b[order]
        for k in range(size):
            x[k] -= a[k, :k] @ x[:k] if k else 0
        for k in reversed(range(size)):
            x[k] = (x[k] - (a[k, k + 1:] @ x[k + 1:] if k + 1 < size else 0)) / a[k, k]
        return x

    return solve
