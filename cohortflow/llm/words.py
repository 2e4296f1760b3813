"""Vectorized whitespace tokenization for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from cohortflow.llm.batches import (
    binary_array,
    get_string_buffers,
    lengths_to_offsets,
    lengths_to_segment_ids,
)


class Words:
    """Splits texts on ASCII whitespace, like `columns.split_words`. Words are indexed across the whole batch.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains words `offsets[t]` to `offsets[t + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = get_string_buffers(texts)
        self._inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def strings(self) -> pa.Array:
        return binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        ).view(pa.large_string())

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.strings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
