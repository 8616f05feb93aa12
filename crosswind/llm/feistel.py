"""Keyed permutations over domains of any size, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from typing import TypeVar

_ROUNDS = 10

Symbol = TypeVar("Symbol")


class FeistelCipher:
    """Derives an independent permutation from a secret for each ``tweak`` and domain size. None has a fixed point."""

    def __init__(self, secret: str):
        if not secret:
            raise ValueError("The secret must not be empty")
        self._key = hashlib.sha256(secret.encode()).digest()

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Return the successor of ``value`` in a keyed cyclic ordering of ``range(domain_size)``."""
        seed = self._key + hashlib.sha256(f"{domain_size}:{tweak}".encode()).digest()
        return self._walk(
            (self._walk(value, domain_size, seed, 1) + 1) % domain_size,
            domain_size,
            seed,
            -1,
        )

    def permute_symbols(
        self,
        symbols: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
        tweak: str,
    ) -> list[Symbol]:
        """Permute symbols within their alphabets as one mixed-radix number, so each output depends on every input."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        result = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            result.append(alphabet[digit])
        return result[::-1]

    @staticmethod
    def _walk(value: int, domain_size: int, seed: bytes, direction: int) -> int:
        """Encrypt (1) or decrypt (-1) over the smallest enclosing square domain, cycle walking until the result is in range."""
        modulus = math.isqrt(domain_size - 1) + 1
        num_bytes = modulus.bit_length() // 8 + 1
        while True:
            halves = list(divmod(value, modulus))
            for round_idx in range(_ROUNDS)[::direction]:
                message = (
                    seed
                    + bytes([round_idx])
                    + halves[1 - round_idx % 2].to_bytes(num_bytes, "big")
                )
                round_output = int.from_bytes(
                    hashlib.shake_256(message).digest(num_bytes + 8), "big"
                )
                halves[round_idx % 2] = (
                    halves[round_idx % 2] + direction * round_output
                ) % modulus
            value = halves[0] * modulus + halves[1]
            if value < domain_size:
                return value
