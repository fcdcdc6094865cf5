"""Exact integer matrix multiplication using float32 arithmetic in a residue number system.

Modulo a prime below 256, every centred residue has magnitude at most 125, so a float32 can sum 1,024 products
without rounding. The Chinese remainder theorem reconstructs the exact product from the results for several primes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from cohortline.llm.vectors import l2_norms, clip_to_int64

# The product of these primes exceeds 300 bits, enough for any inner product of int64 vectors.
PRIMES = tuple(
    n
    for n in range(255, 2, -2)
    if all(n % factor for factor in range(3, math.isqrt(n) + 1))
)

_MAX_EXACT_COLUMNS = 1024


class ResidueMatrix:
    """An int64 matrix that lazily computes and caches its residues for each prime."""

    def __init__(self, integers: np.ndarray) -> None:
        self.integers = integers
        self.longest = l2_norms(integers).max(initial=0)
        self._planes: dict[int, np.ndarray] = {}

    def modulo(self, prime: int) -> np.ndarray:
        """Return the residues modulo `prime`, centred on zero, as float32."""
        if prime not in self._planes:
            residues = self.integers % prime
            self._planes[prime] = (residues - prime * (residues > prime // 2)).astype(
                np.float32
            )
        return self._planes[prime]


def select_primes(bound: float) -> Sequence[int]:
    """Return the fewest primes that uniquely represent all integers within +/-`bound`, even if `bound` was rounded."""
    return next(
        PRIMES[:n]
        for n in range(1, len(PRIMES) + 1)
        if math.prod(PRIMES[:n]) > 2.001 * bound
    )


def exact_inner_products(left: ResidueMatrix, right: ResidueMatrix) -> np.ndarray:
    """Return the inner product of each row of `left` with each row of `right`, clipped to the int64 range."""
    primes = select_primes(left.longest * right.longest)
    residues = [
        _product_modulo(left.modulo(prime), right.modulo(prime), prime)
        for prime in primes
    ]
    digits, modulus = _mixed_radix_digits(residues, primes), math.prod(primes)
    if modulus >= 2**24:
        digits = [
            digit.astype(np.int64).astype(np.int64 if modulus < 2**63 else object)
            for digit in digits
        ]
    total = digits.pop()
    while digits:
        total *= primes[len(digits) - 1]
        total += digits.pop()
    return clip_to_int64(total)


def _product_modulo(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    total = 0
    for start in range(0, max(left.shape[1], 1), _MAX_EXACT_COLUMNS):
        columns = slice(start, start + _MAX_EXACT_COLUMNS)
        product = left[:, columns] @ right[:, columns].T
        total = _reduce_modulo(product + total if start else product, prime)
    return total


def _mixed_radix_digits(
    residues: list[np.ndarray], primes: Sequence[int]
) -> list[np.ndarray]:
    """Convert residues to mixed-radix digits in place (Garner's algorithm). Centred digits preserve the sign."""
    radices = [math.prod(primes[:n]) for n in range(len(primes))]
    for n, (digit, prime) in enumerate(zip(residues, primes)):
        inverse = pow(radices[n], -1, prime)
        digit *= inverse
        for previous_digit, radix in zip(residues[:n], radices):
            digit -= previous_digit * (radix * inverse % prime)
        _reduce_modulo(digit, prime)
    return residues


def _reduce_modulo(values: np.ndarray, prime: int) -> np.ndarray:
    """Take a multiple of `prime` off whole numbers in place: the nearest one, if they are below two million."""
    multiples = values * (1 / prime)
    np.rint(multiples, out=multiples)
    multiples *= prime
    values -= multiples
    return values
