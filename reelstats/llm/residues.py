"""Exact products of integer matrices by fast 32-bit float multiplication.

A float32 product of matrices is exact while every sum stays below 2**24.  The
integers are therefore reduced modulo several small primes, each pair of
residue matrices is multiplied on its own, and the Chinese remainder theorem
gives the signed products back.
"""

from __future__ import annotations

import numpy as np

EXACT_FLOAT32 = 1 << 24
#: Largest product that can be rebuilt; intermediate values stay exact in float64.
LARGEST_PRODUCT = 1 << 42


def moduli(width: int, bound: float) -> list[int]:
    """Primes for inner products of ``width`` terms whose absolute values reach ``bound`` at most.

    The residues of the largest one can still be summed exactly in float32,
    and together they tell ``2 * bound + 1`` values apart.
    """
    if bound > LARGEST_PRODUCT:
        raise ValueError(f"inner products up to {bound:.0f} are beyond exact reconstruction; scale the vectors down")
    candidate = min(1021, 2 * int((EXACT_FLOAT32 / max(1, width)) ** 0.5) - 1)
    primes, reach = [], 1
    while reach <= 2 * bound:
        if candidate < 3:
            raise ValueError(f"vectors of {width} components are too long")
        if all(candidate % divisor for divisor in range(2, int(candidate**0.5) + 1)):
            primes.append(candidate)
            reach *= candidate
        candidate -= 1
    return primes


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Each whole number's residue of smallest absolute value."""
    return values - prime * np.rint(values / prime)


def residues(matrix: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """One float32 matrix of residues for each prime."""
    return [_centred(matrix, prime).astype(np.float32) for prime in primes]


def products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """The inner product of every row of one matrix with every row of the other, from their residues."""
    digits: list[np.ndarray] = []
    for prime, a, b in zip(primes, left, right):
        digit = _centred((a @ b.T).astype(np.float64), prime)
        for earlier, known in zip(primes, digits):
            digit = _centred((digit - known) * pow(earlier, -1, prime), prime)
        digits.append(digit)
    total = np.zeros((len(left[0]), len(right[0]))) if primes else np.zeros((0, 0))
    for prime, digit in zip(reversed(primes), reversed(digits)):
        total = total * prime + digit
    return total.astype(np.int64)
