"""Largest eigenvalues and eigenvectors of a symmetric integer matrix, by exact arithmetic.

The characteristic polynomial is computed modulo many primes and put together by the Chinese
remainder theorem. As the matrix is positive semi-definite, all roots are real, and the sign changes of
the polynomial shifted to x count the roots above x exactly. That isolates the roots whatever their
distance, and tells equal roots from close ones. Numbers are integers in units of 2 ** -BITS.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt, prod

import numpy as np

BITS = 128
_VECTOR_BITS = 256


def primes(product: int) -> list[int]:
    """Primes below 2 ** 31, from the largest down, until their product exceeds ``product``."""
    def is_prime(n: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        powers = ([pow(base, odd << k, n) for k in range(twos)] for base in (2, 7, 61))  # enough below 2 ** 32
        return all(p[0] == 1 or n - 1 in p for p in powers)

    found, n = [], 2**31 - 1
    while prod(found) <= product:
        if is_prime(n):
            found.append(n)
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo a prime, highest power first.

    ``matrix`` (64-bit integers, reduced modulo ``p``) is brought to Hessenberg form by similarity steps.
    """
    a, size = matrix.copy(), len(matrix)
    for k in range(1, size - 1):
        rows = k + np.flatnonzero(a[k:, k - 1])
        if not len(rows):
            continue
        a[[k, rows[0]]] = a[[rows[0], k]]
        a[:, [k, rows[0]]] = a[:, [rows[0], k]]
        factors = a[k + 1 :, k - 1] * pow(int(a[k, k - 1]), -1, p) % p
        a[k + 1 :] = (a[k + 1 :] - factors[:, None] * a[k]) % p
        a[:, k] = (a[:, k] + (a[:, k + 1 :] * factors % p).sum(axis=1)) % p
    leading = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks, lowest power first
    leading[0, 0] = 1
    below = np.ones(size, np.int64)  # products of the entries below the diagonal
    for k in range(size):
        if k:
            below[:k] = below[:k] * a[k, k - 1] % p
        weights = a[: k + 1, k] * below[: k + 1] % p
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[: k + 1] % p).sum(axis=0)) % p
    return leading[size, ::-1].tolist()


def combine(residues: list[list[int]], moduli: list[int]) -> list[int]:
    """The integers, of either sign, that leave the given residues modulo each prime."""
    product = prod(moduli)
    units = [product // p * pow(product // p, -1, p) for p in moduli]
    totals = [sum(r * unit for r, unit in zip(column, units)) % product for column in zip(*residues)]
    return [t - product if 2 * t > product else t for t in totals]


def _roots_above(coefficients: list[int], x: int) -> int:
    shifted = list(coefficients)
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += x * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(coefficients: list[int], x: int) -> int:
    total = 0
    for c in coefficients:
        total = total * x + c
    return total


def largest_roots(coefficients: list[int], n: int) -> list[int]:
    """The ``n`` largest roots above 0, each as often as it occurs, rounded up to units of 2 ** -BITS.

    Fewer if there are fewer. The polynomial's leading coefficient is 1, and all of its roots are real and not negative.
    """
    scaled = [c << (BITS * k) for k, c in enumerate(coefficients)]
    top = -scaled[1] + 1  # above the sum of all roots
    above = {0: _roots_above(scaled, 0), top: 0}
    roots = []
    for rank in range(1, min(n, above[0]) + 1):
        low = max(x for x, count in above.items() if count >= rank)
        high = min(x for x, count in above.items() if count < rank)
        while high - low > 1 and (above[low], above[high]) != (rank, rank - 1):
            middle = (low + high) // 2
            above[middle] = _roots_above(scaled, middle)
            low, high = (middle, high) if above[middle] >= rank else (low, middle)
        positive = rank % 2 == 1  # the polynomial's sign between this root and the next higher one
        while high - low > 1:
            middle = (low + high) // 2
            value = _value(scaled, middle)
            low, high = (low, middle) if value == 0 or (value > 0) == positive else (middle, high)
        roots.append(high)
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution in units of 2 ** -_VECTOR_BITS, by elimination with the largest pivots."""
    a, size = np.column_stack([matrix, right]), len(matrix)
    for k in range(size):
        best = max(range(k, size), key=lambda row: abs(a[row, k]))
        a[[k, best]] = a[[best, k]]
        a[k, k] = a[k, k] or 1
        factors = (a[k + 1 :, k] << _VECTOR_BITS) // a[k, k]
        a[k + 1 :, k:] -= (factors[:, None] * a[k, k:]) >> _VECTOR_BITS
    solution = np.zeros(size, object)
    for k in reversed(range(size)):
        solution[k] = ((a[k, size] << _VECTOR_BITS) - (a[k, k + 1 : size] * solution[k + 1 :]).sum()) // a[k, k]
    return solution


def eigenvectors(matrix: np.ndarray, roots: list[int]) -> Iterator[np.ndarray]:
    """A unit eigenvector for each root, its largest entry positive.

    ``matrix`` holds Python integers. One step of inverse iteration from a random vector is enough,
    since a root is known to far more digits than the result has. Vectors of equal roots are kept apart by
    taking out the earlier ones.
    """
    rng, found = np.random.default_rng(0), []

    def without_earlier(vector: np.ndarray) -> np.ndarray:
        for other in found:
            vector = vector - ((vector * other).sum() * other >> 2 * _VECTOR_BITS)
        return vector

    for root in roots:
        start = np.array([int(x) << _VECTOR_BITS for x in rng.integers(1 << 20, 1 << 30, len(matrix))], object)
        shifted = matrix << BITS
        shifted[np.diag_indices(len(matrix))] -= root
        vector = without_earlier(_solve(shifted, without_earlier(start)))
        vector = (vector << _VECTOR_BITS) // isqrt(int((vector * vector).sum()))
        found.append(vector)
        unit = np.array([int(x) / 2**_VECTOR_BITS for x in vector])
        yield unit * np.sign(unit[np.abs(unit).argmax()])
