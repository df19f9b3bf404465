"""A keyed permutation of the integers below any bound, using an alternating Feistel network with cycle walking.

The construction follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

import hashlib
import hmac
from math import isqrt

ROUNDS = 10


class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)``, independent for each combination of ``key`` and ``tweak``."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self.size = size
        self._side = isqrt(size - 1) + 1
        self._secret = hmac.digest(key, f"{size:x}:{tweak}".encode(), "sha256")
        # Sixteen extra bytes make the modulo bias negligible.
        self._bytes = self._side.bit_length() // 8 + 17

    def _noise(self, round_index: int, half: int) -> int:
        return int.from_bytes(
            hashlib.shake_256(self._secret + b"%d:%x" % (round_index, half)).digest(
                self._bytes
            )
        )

    def forward(self, value: int) -> int:
        """Permute ``value`` over the smallest square domain covering the range, cycle walking until it is in range."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in range(ROUNDS):
                left, right = (
                    right,
                    (left + self._noise(round_index, right)) % self._side,
                )
            if (value := left * self._side + right) < self.size:
                return value

    def backward(self, value: int) -> int:
        """Apply the inverse of :meth:`forward`."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in reversed(range(ROUNDS)):
                left, right = (
                    right - self._noise(round_index, left)
                ) % self._side, left
            if (value := left * self._side + right) < self.size:
                return value

    def successor(self, value: int) -> int:
        """Return the next value in permuted order. For ``size > 1`` this is a permutation with no fixed points."""
        return self.backward((self.forward(value) + 1) % self.size)
