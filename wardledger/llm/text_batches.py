"""Vectorised steps that tasks share: bounded slices of text, word spans, hashes, ragged arrays."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def slice_batches(batches: Batches, column: str, size: int = 1 << 20) -> Batches:
    """Cut batches so that each holds about `size` bytes of `column`. No text is ever cut."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        before = np.cumsum(lengths, dtype=np.int64) - lengths
        firsts = np.flatnonzero(np.diff(before // size, prepend=-1))
        for first, end in pairwise([*firsts, len(batch)]):
            yield batch.slice(first, end - first)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds of each text in them. Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case. Other letters stay as they are."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def hash_words(
    data: np.ndarray, bounds: np.ndarray, kinds: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each of `word_spans`, and the bounds of each text among those hashes."""
    starts, ends = word_spans(data, bounds, kinds)
    return hash_spans(data, starts, ends), np.searchsorted(starts, bounds)


def word_spans(
    data: np.ndarray, bounds: np.ndarray, kinds: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Where every word starts, and where it ends.

    `kinds` gives each of the 256 byte values a kind. A word is a longest run of one kind within
    one text, and kind 0 only separates words.
    """
    kind = np.frombuffer(data.tobytes().translate(kinds), np.uint8)
    changes = np.ones(len(data) + 1, bool)
    changes[1:-1] = kind[1:] != kind[:-1]
    changes[bounds] = True
    cuts = np.flatnonzero(changes)
    is_word = kind[cuts[:-1]] != 0
    return cuts[:-1][is_word], cuts[1:][is_word]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each span's hash: the sum over its eight-byte limbs, each mixed with the bytes left."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    limb_at = np.ndarray(len(data), "<u8", padded, strides=1)
    limbs = (ends - starts + 7) // 8
    places = np.repeat(starts, limbs) + 8 * concat_ranges(limbs)
    left = (np.repeat(ends, limbs) - places).view(np.uint64)
    own_bytes = limb_at[places] << 8 * (8 - np.minimum(left, 8))
    return np.add.reduceat(
        mix64(mix64(own_bytes) + left), lengths_to_offsets(limbs)[:-1]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, as the SplitMix64 generator does."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. Much faster than `np.unique` on hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where stretches of these lengths begin when laid in a row, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """The numbers from 0 to each length, exclusive, in a row."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """One Arrow list for each of one or more arrays."""
    bounds = lengths_to_offsets([len(array) for array in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, np.concatenate(arrays))
