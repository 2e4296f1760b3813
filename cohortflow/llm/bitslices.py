"""Bit-sliced counters that update all 64 lanes of a machine word in parallel."""

import numpy as np

LANES = 64
ALL_LANES = np.uint64(2**64 - 1)


def pack_lanes(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into zero-padded 64-bit words, least significant bit first."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    words = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // LANES)), "<u8")
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def unpack_lanes(words: np.ndarray) -> np.ndarray:
    """Unpack words into a boolean array, including the padding bits. Inverse of `pack_lanes`."""
    return np.unpackbits(
        np.ascontiguousarray(words).view(np.uint8), axis=-1, bitorder="little"
    ).view(bool)


class LaneCounter:
    """One counter per bit position in an array of words, implemented with carry-save addition.

    Level `k` holds up to two words of weight 2**k. Adding a third runs a full adder, which keeps the sum and carries
    to the next level, so an addition costs an amortized five word operations regardless of the counts.
    """

    def __init__(self):
        self._levels: list[list[np.ndarray]] = []

    def add(self, words: np.ndarray) -> None:
        """Increment the counter of each lane whose bit is set."""
        for pending in self._levels:
            if len(pending) < 2:
                pending.append(words)
                return
            sum_bits, words = _full_adder(*pending, words)
            pending[:] = [sum_bits]
        self._levels.append([words])

    def exceeds(self, threshold: int) -> np.ndarray:
        """Return a bitmask of lanes whose count exceeds a non-negative `threshold`. Requires a prior call to `add`."""
        exceeds_mask = carry = zero = np.zeros_like(self._levels[0][0])
        for level, pending in enumerate([*self._levels, []]):
            sum_bits, carry = _full_adder(*[*pending, zero, zero][:2], carry)
            exceeds_mask = (
                exceeds_mask & sum_bits
                if threshold >> level & 1
                else exceeds_mask | sum_bits
            )
        return zero if threshold >> len(self._levels) + 1 else exceeds_mask

    def keep(self, rows: np.ndarray) -> None:
        """Retain only the counters for the selected rows."""
        self._levels = [[words[rows] for words in pending] for pending in self._levels]


def _full_adder(
    a: np.ndarray, b: np.ndarray, carry_in: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    partial_sum = a ^ b
    return partial_sum ^ carry_in, a & b | partial_sum & carry_in
