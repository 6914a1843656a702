"""A keyed permutation over an integer range of any size, using a Feistel network with cycle walking."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation determined by ``key``, domain and tweak. Set ``backwards`` to apply its inverse."""

    key: bytes = field(repr=False)
    backwards: bool = False

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``[0, size)``. There are no fixed points unless ``size`` is 1.

        The network defines a secret cyclic order over the domain, and each value maps to its neighbour.
        """
        key_material = (
            f"{len(self.key)}:".encode() + self.key + f":{size:x}:{tweak}".encode()
        )
        subkey = hashlib.blake2b(key_material, digest_size=32).digest()
        position = _cycle_walk(value, size, subkey, range(ROUNDS))
        return _cycle_walk(
            (position + (-1 if self.backwards else 1)) % size,
            size,
            subkey,
            range(ROUNDS)[::-1],
        )

    def permute_fields(
        self, fields: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute fields as one mixed-radix integer. Each stays in its own domain, such as an alphabet or a range."""
        value = 0
        for item, domain in zip(fields, domains, strict=True):
            value = value * len(domain) + domain.index(item)
        value = self.permute(value, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            value, index = divmod(value, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]


def _cycle_walk(value: int, size: int, subkey: bytes, rounds: range) -> int:
    """Apply the Feistel network until the result is below ``size``. Reversing ``rounds`` gives the inverse."""
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    half_bytes = (half_bits + 7) // 8
    while True:
        left, right = value >> half_bits, value & mask
        for round_index in rounds:
            digest = hashlib.shake_256(
                subkey + bytes([round_index]) + right.to_bytes(half_bytes)
            ).digest(half_bytes)
            left, right = right, left ^ (int.from_bytes(digest) & mask)
        value = right << half_bits | left
        if value < size:
            return value
