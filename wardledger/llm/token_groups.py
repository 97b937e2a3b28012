"""Executor-side steps of the Jaccard join. A token is the hash of a shingle."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from wardledger.llm.links import summarize_tile
from wardledger.llm.text_batches import (
    Batches,
    to_list_array,
    hash_words,
    lower_ascii,
    mix64,
    slice_batches,
    sorted_distinct,
    to_utf8_buffer,
)

# Each member's set is stored as indices into `tokens`, the sorted union of the group's sets.
GROUP_SCHEMA = "nodes array<bigint>, copies array<bigint>, sets array<array<int>>, tokens array<bigint>"

# Prefixes are extended so that similar sets share at least this many prefix tokens.
PREFIX_HITS = 3

_WORD_BYTES = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_SKETCH_TOKENS = 8
_COLUMNS_PER_CHUNK = 8192


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct tokens in ascending order."""
    data, offsets = to_utf8_buffer(texts)
    word_hashes, offsets = hash_words(lower_ascii(data), offsets, _WORD_BYTES)
    # Zero-pad each text so that one with fewer than `width` words still yields a single shingle.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    tokens = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        tokens = mix64(tokens + padded[shift : shift - width])
    tokens = tokens.view(np.int64)
    counts = np.diff(offsets)
    counts = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    starts = offsets[:-1] + width * np.arange(len(counts))
    return [
        sorted_distinct(tokens[start : start + count])
        for start, count in zip(starts, counts)
    ]


def describe_sets(width: int, probed_share: float, batches: Batches) -> Batches:
    """Yield each shingle set's size, fingerprint, bottom-k sketch and tokens in the probed hash range."""
    probe_limit = min(int((probed_share - 0.5) * 2**64), 2**63 - 1)
    for batch in slice_batches(batches, "text"):
        sets = build_shingle_sets(batch["text"], width)
        fingerprints = [
            xxhash.xxh3_128_digest(tokens) if len(tokens) else None for tokens in sets
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "size": [len(tokens) for tokens in sets],
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "sketch": to_list_array([tokens[:_SKETCH_TOKENS] for tokens in sets]),
                "probes": to_list_array(
                    [tokens[: tokens.searchsorted(probe_limit)] for tokens in sets]
                ),
            }
        )


def build_group(width: int, members: pa.RecordBatch) -> pa.RecordBatch:
    """Build a single row containing a group's members and the union of their tokens."""
    sets = [
        tokens
        for batch in slice_batches([members], "text")
        for tokens in build_shingle_sets(batch["text"], width)
    ]
    union = sorted_distinct(np.concatenate(sets))
    nodes = members["node"].to_numpy()
    return pa.record_batch(
        {
            "group": nodes.min(keepdims=True),
            "nodes": to_list_array([nodes]),
            "copies": to_list_array([members["copies"].to_numpy()]),
            "sets": pa.ListArray.from_arrays(
                [0, len(sets)],
                to_list_array(
                    [union.searchsorted(tokens).astype("i4") for tokens in sets]
                ),
            ),
            "tokens": to_list_array([union]),
        }
    )


@dataclass(frozen=True)
class _Group:
    nodes: np.ndarray
    copies: np.ndarray
    tokens: np.ndarray
    places: np.ndarray
    bounds: np.ndarray

    @classmethod
    def read(cls, row: pa.StructScalar) -> "_Group":
        sets = row["sets"].values
        offsets = sets.offsets.to_numpy().astype(np.int64)
        arrays = (row[name].values.to_numpy() for name in ("nodes", "copies", "tokens"))
        return cls(*arrays, sets.flatten().to_numpy(), offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def qualifying(self, is_shared: np.ndarray, percent: int) -> np.ndarray:
        """Return the indices of members that overlap another group's union enough to be candidates."""
        overlaps = np.add.reduceat(
            is_shared[self.places], self.bounds[:-1], dtype=np.int64
        )
        return np.flatnonzero(100 * overlaps >= percent * self.sizes)

    def incidence(self, members: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Build the binary incidence matrix of the given members and tokens of the union."""
        column_by_token = np.full(len(self.tokens), len(token_indices))
        column_by_token[token_indices] = np.arange(len(token_indices))
        matrix = np.zeros((len(self.nodes), len(token_indices) + 1), np.float32)
        matrix[
            np.repeat(np.arange(len(self.nodes)), self.sizes),
            column_by_token[self.places],
        ] = 1
        return matrix[members, :-1]


def group_prefixes(percent: int, batches: Batches) -> Batches:
    """Yield the prefix-filter tokens used as join keys for each group that could match another.

    `shared` lists the tokens that also occur in other groups, rarest first. Tokens unique to the
    group sort before them and count towards a member's prefix length, but don't need to be joined.
    """
    for batch in batches:
        for group_id, row, shared in zip(
            batch["group"], batch["content"], batch["shared"]
        ):
            group = _Group.read(row)
            shared = shared.values.to_numpy()
            ranks = np.full(len(group.tokens), -1)
            ranks[group.tokens.searchsorted(shared)] = np.arange(len(shared))
            prefixes, sizes = [], []
            for start, end in pairwise(group.bounds):
                max_misses = (end - start) * (100 - percent) // 100
                prefix = np.sort(ranks[group.places[start:end]])[
                    : max_misses + PREFIX_HITS
                ]
                if prefix[max_misses] >= 0:
                    prefixes.append(prefix[prefix >= 0])
                    sizes.append(end - start)
            if prefixes:
                yield pa.record_batch(
                    {
                        "group": [group_id.as_py()],
                        "smallest": [min(sizes)],
                        "largest": [max(sizes)],
                        "prefix": to_list_array(
                            [shared[sorted_distinct(np.concatenate(prefixes))]]
                        ),
                    }
                )


def open_groups(percent: int, batches: Batches) -> Batches:
    """Compare members by exact Jaccard similarity across two groups, or within one if `other` is null."""
    for batch in batches:
        for group, other in zip(batch["one"], batch["other"]):
            group = _Group.read(group)
            if other.is_valid:
                other = _Group.read(other)
                left, right = _find_similar_pairs(group, other, percent)
                nodes = np.concatenate([group.nodes, other.nodes])
                copies = np.concatenate([group.copies, other.copies])
                yield summarize_tile(nodes, copies, left, right + len(group.nodes))
            else:
                left, right = _find_similar_pairs(group, group, percent)
                yield summarize_tile(
                    group.nodes, group.copies, left[left < right], right[left < right]
                )


def _find_similar_pairs(
    left: _Group, right: _Group, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    in_right = np.isin(left.tokens, right.tokens, assume_unique=True)
    in_left = np.isin(right.tokens, left.tokens, assume_unique=True)
    left_candidates = left.qualifying(in_right, percent)
    right_candidates = right.qualifying(in_left, percent)
    overlaps = np.zeros((len(left_candidates), len(right_candidates)), np.int64)
    left_columns = np.flatnonzero(in_right)
    right_columns = np.flatnonzero(in_left)
    for start in range(
        0, len(left_columns) if overlaps.size else 0, _COLUMNS_PER_CHUNK
    ):
        chunk = slice(start, start + _COLUMNS_PER_CHUNK)
        left_matrix = left.incidence(left_candidates, left_columns[chunk])
        overlaps += (
            left_matrix @ right.incidence(right_candidates, right_columns[chunk]).T
        ).astype(np.int64)
    union_sizes = (
        left.sizes[left_candidates, None] + right.sizes[right_candidates] - overlaps
    )
    left_indices, right_indices = np.nonzero(100 * overlaps >= percent * union_sizes)
    return left_candidates[left_indices], right_candidates[right_indices]
