"""Keyed permutations of integer ranges, and format-preserving permutations of strings."""

import hashlib
import math
from collections.abc import Sequence

_ROUNDS = 10


class FeistelCipher:
    """A balanced Feistel network with cycle walking (Black and Rogaway, 2002).

    Each combination of ``tweak`` and domain size selects an independent permutation under the
    same key.
    """

    def __init__(self, key: str | bytes) -> None:
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(
            key.encode() if isinstance(key, str) else key
        ).digest()

    def permute(
        self, value: int, domain_size: int, tweak: str, inverse: bool = False
    ) -> int:
        """Apply the keyed permutation of ``range(domain_size)``, or its inverse, to ``value``."""
        half_bits = max(((domain_size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        half_bytes = (half_bits + 7) // 8
        prefix = self._key + f"{tweak}:{domain_size:x}:".encode()
        while True:
            halves = [value >> half_bits, value & mask]
            for round_index in range(_ROUNDS)[:: -1 if inverse else 1]:
                message = (
                    prefix
                    + bytes([round_index])
                    + halves[1 - round_index % 2].to_bytes(half_bytes)
                )
                digest = hashlib.shake_256(message).digest(half_bytes)
                halves[round_index % 2] ^= int.from_bytes(digest) & mask
            value = halves[0] << half_bits | halves[1]
            if value < domain_size:
                return value

    def derange(self, value: int, domain_size: int, tweak: str) -> int:
        """Map ``value`` to its successor in permuted order, a bijection with no fixed points."""
        next_position = (self.permute(value, domain_size, tweak) + 1) % domain_size
        return self.permute(next_position, domain_size, tweak, inverse=True)

    def derange_choices(
        self, values: Sequence, choices: Sequence[Sequence], tweak: str
    ) -> list:
        """Derange ``values`` as one mixed-radix number, keeping each within its own ``choices``."""
        encoded = 0
        for value, options in zip(values, choices, strict=True):
            encoded = encoded * len(options) + options.index(value)
        encoded = self.derange(encoded, math.prod(map(len, choices)), tweak)
        decoded = []
        for options in reversed(choices):
            encoded, index = divmod(encoded, len(options))
            decoded.append(options[index])
        return decoded[::-1]

    def derange_text(self, text: str, alphabets: Sequence[str], tweak: str) -> str:
        """Map each character within its alphabet. Characters in no alphabet are unchanged."""
        choices = [next((a for a in alphabets if char in a), char) for char in text]
        return "".join(self.derange_choices(text, choices, tweak))
