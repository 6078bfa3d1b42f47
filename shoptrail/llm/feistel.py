"""Keyed permutations of the integers in ``[0, bound)``, using a cycle-walking Feistel network."""

from collections.abc import Iterable, Sequence
from hashlib import shake_256
from math import prod

_FEISTEL_ROUNDS = 10


class FeistelCipher:
    """Format-preserving cipher that shifts each value ``step`` positions along a keyed cycle.

    The cycle orders all values in the domain by their Feistel ciphertext (Black and Rogaway, 2002).
    The mapping is therefore a bijection. Step 1 has no fixed points unless the domain has a single
    value, and step -1 inverts it.
    """

    def __init__(self, key: bytes, step: int = 1):
        if not key:
            raise ValueError("The key must not be empty")
        self._key = shake_256(key).digest(32)
        self._step = step

    def number(self, value: int, bound: int, tweak: str) -> int:
        """Encrypt an integer in ``[0, bound)``, with a separate permutation per tweak and bound."""
        seed = self._key + f"{tweak}:{bound:x}:".encode()
        ciphertext = _permute(value, bound, seed, range(_FEISTEL_ROUNDS))
        return _permute(
            (ciphertext + self._step) % bound, bound, seed, range(_FEISTEL_ROUNDS)[::-1]
        )

    def symbols(
        self, symbols: Iterable, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Encrypt a sequence as a mixed-radix integer, keeping each symbol in its own alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, prod(map(len, alphabets)), tweak)
        mapped = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            mapped.append(alphabet[index])
        return mapped[::-1]


def _permute(value: int, bound: int, seed: bytes, rounds: range) -> int:
    """Apply the Feistel network until the result is below ``bound``. Reverse ``rounds`` to invert."""
    half_bits = (bound.bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    while True:
        left, right = value >> half_bits, value & mask
        for round_index in rounds:
            digest = shake_256(b"%b%d:%x" % (seed, round_index, right)).digest(
                half_bits // 8 + 1
            )
            left, right = right, left ^ (int.from_bytes(digest) & mask)
        value = right << half_bits | left
        if value < bound:
            return value
