"""A compressed passage index for measuring how much of a text already appears in an earlier document.

Implements a word-level FM-index (Ferragina and Manzini, FOCS 2000). All operations are vectorized, so thousands of
searches run in one batch.
"""

import numpy as np

from cohortflow.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
)
from cohortflow.llm.bitslices import LANES, pack_lanes

_BLOCK = 16
_LOWER_BIT_MASKS = (np.uint64(1) << np.arange(LANES, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """Stores a symbol sequence as one bit vector per symbol bit, with a cumulative popcount every 64 bits.

    Uses the pointer-free wavelet matrix layout: the nodes of each level are contiguous, with zero-bit nodes first.
    Levels run from the least significant bit up, so the leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            words = pack_lanes(np.append(bits, False))
            ones_before = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self._levels.append((words, ones_before, len(bits) - int(ones_before[-1])))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of all smaller symbols plus the symbol's occurrences before the position."""
        for level, (words, ones_before, n_zeros) in enumerate(self._levels):
            word_idx = positions >> 6
            rank1 = ones_before.take(word_idx) + np.bitwise_count(
                words.take(word_idx) & _LOWER_BIT_MASKS.take(positions & 63)
            )
            rank0 = positions - rank1
            positions = rank0 + (symbols >> level & 1) * (rank1 + n_zeros - rank0)
        return positions


class RangeMinimumIndex:
    """Answers range minimum queries over a sequence in linear space.

    Stores prefix and suffix minima within each block. The sparse table of minima over power-of-two ranges covers whole
    blocks only.
    """

    def __init__(self, values: np.ndarray):
        blocks = np.pad(values, (0, -len(values) % _BLOCK), "edge").reshape(-1, _BLOCK)
        self._values = values
        self._from_start = np.minimum.accumulate(blocks, axis=1).ravel()
        self._to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        self._spans = np.empty((len(blocks).bit_length(), len(blocks)), values.dtype)
        self._spans[0] = self._to_end[::_BLOCK]
        for level, level_minima in enumerate(self._spans[:-1]):
            self._spans[level + 1] = np.minimum(
                level_minima, np.roll(level_minima, -(1 << level))
            )

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range `[low, high)`. Requires `high > low`."""
        first_block = low // _BLOCK + 1
        end_block = (high - 1) // _BLOCK
        minima = np.minimum(self._to_end[low], self._from_start[high - 1])
        wide_idx = np.flatnonzero(first_block < end_block)
        level = np.frexp(end_block[wide_idx] - first_block[wide_idx])[1] - 1
        inner_minima = np.minimum(
            self._spans[level, first_block[wide_idx]],
            self._spans[level, end_block[wide_idx] - (1 << level)],
        )
        minima[wide_idx] = np.minimum(minima[wide_idx], inner_minima)

        in_block_idx = np.flatnonzero(first_block > end_block)
        minima[in_block_idx] = self._values[low[in_block_idx]]
        for offset in range(1, _BLOCK):
            in_block_idx = in_block_idx[low[in_block_idx] + offset < high[in_block_idx]]
            minima[in_block_idx] = np.minimum(
                minima[in_block_idx], self._values[low[in_block_idx] + offset]
            )
        return minima


class FmIndex:
    """FM-index over concatenated passages of non-negative `symbols`, with per-passage `lengths` and `sources`.

    Stores only the Burrows-Wheeler transform, in a wavelet tree, and the source of each sorted suffix. The passages
    and their suffix array are discarded.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, sources: np.ndarray):
        text = np.insert(
            symbols.astype(np.int64) + 1, lengths_to_offsets(lengths)[1:], 0
        )
        suffix_array = _build_suffix_array(text)
        self._size = len(text)
        self._alphabet = int(text.max())
        self._transform = WaveletTree(text[suffix_array - 1])
        downcast_sources = sources.astype(np.min_scalar_type(sources.max()))
        self._sources = RangeMinimumIndex(
            downcast_sources[lengths_to_segment_ids(lengths + 1)[suffix_array]]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        ends: np.ndarray,
        source_cutoffs: np.ndarray,
        max_length: int,
    ) -> np.ndarray:
        """Return the length of the longest match ending at each of `ends`, capped at `max_length`.

        Only sources less than the corresponding `source_cutoffs` entry count. Each search extends its match backward
        one symbol at a time until no such source remains. The caller must ensure that at least `max_length` symbols
        lead up to each end position.
        """
        match_lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        bounds = np.repeat([[0], [self._size]], len(ends), axis=1)
        for length in range(1, max_length + 1):
            query_symbols = symbols[ends[active] - length + 1] + 1
            bounds = self._transform.sorted_position(query_symbols, bounds)
            matches = np.flatnonzero(
                (bounds[0] < bounds[1]) & (query_symbols <= self._alphabet)
            )
            earlier_matches = matches[
                self._sources.between(*bounds.take(matches, axis=1))
                < source_cutoffs[active[matches]]
            ]
            active = active[earlier_matches]
            bounds = bounds.take(earlier_matches, axis=1)
            match_lengths[active] = length
        return match_lengths


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each 0 terminates a passage and is ranked by position to break ties."""
    keys = np.where(text == 0, np.arange(len(text)), text + len(text))
    prefix_length = 1
    while True:
        order = np.argsort(keys)
        is_new_key = run_start_mask(keys[order])
        if is_new_key.all():
            return order
        keys[order] = np.cumsum(is_new_key)
        keys = keys * (len(text) + 1) + np.roll(keys, -prefix_length)
        prefix_length *= 2
