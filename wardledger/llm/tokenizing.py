"""Batch tokenization with a per-task cache that avoids re-encoding repeated words."""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardledger.llm.text_batches import lengths_to_offsets, to_utf8_buffer

_OTHER, _LETTER, _STOP, _VISIBLE, _SPACE, _BREAK = range(6)
_KIND_BY_CHAR = (
    dict.fromkeys(string.digits + string.punctuation, _VISIBLE)
    | dict.fromkeys(string.ascii_letters, _LETTER)
    | dict.fromkeys(".,:;!?#$%&*", _STOP)
    | {" ": _SPACE, "\n": _BREAK}
)
_BYTE_KINDS = bytes(_KIND_BY_CHAR.get(chr(byte), _OTHER) for byte in range(256))

# The pre-tokenizer never splits these words, so they can be passed directly to the BPE model.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"

# Byte-level tokenizers map non-printable bytes to code points starting at 256.
_UNPRINTABLE = (
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
)
_BYTE_TO_CODE_POINT = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}

_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 1024


def read_tokenizer(path: str | None = None) -> str:
    """The JSON of a `tokenizers` file, by default `byte_bpe_50k.json` in `$TOKENIZER_DIR`.

    It is read where the job is submitted and sent to the tasks, which need no copy of the file.
    """
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return file.read_text(encoding="utf-8")


class BatchEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, much faster.

    A byte-level tokenizer never merges across word boundaries, so texts are split at unambiguous
    boundaries and only words missing from the task's cache are encoded. With any other tokenizer,
    each text is treated as a single word.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty strings."""
        data, offsets = to_utf8_buffer(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(words.take(misses), _PLAIN_WORD)
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self._by_word
        cache_indices[misses[is_plain]] = self._learn(
            words.take(misses[is_plain]), self._merge_each
        )
        cache_indices[misses[~is_plain]] = self._learn(
            words.take(misses[~is_plain]), self._encode_each
        )
        return self._ids.take(cache_indices)

    def _learn(
        self, new_words: pa.Array, encode: Callable[[list[str]], pa.Array]
    ) -> np.ndarray:
        """Encode and cache new words, and return their cache indices."""
        word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        chunks = (
            word_list[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(encode, chunks)])
        self._words = pa.concat_arrays([self._words, new_words])
        return np.arange(len(self._words) - len(new_words), len(self._words))

    def _merge_each(self, words: list[str]) -> pa.Array:
        byte_level_words = (
            "|".join(words)
            .encode()
            .decode("latin-1")
            .translate(_BYTE_TO_CODE_POINT)
            .split("|")
        )
        tokens = list(map(self._tokenizer.model.tokenize, byte_level_words))
        ids = np.array(
            [token.id for word_tokens in tokens for token in word_tokens], np.uint32
        )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(list(map(len, tokens))), ids
        )

    def _encode_each(self, words: list[str]) -> pa.Array:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(np.array(encoded.word_ids, int), minlength=len(words))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(encoded.ids, np.uint32)
        )


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    expected_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return all(
        config.get(name) == value for name, value in expected_config.items()
    ) and not any(
        added_token.lstrip
        or added_token.rstrip
        or added_token.single_word
        or {_STOP, _SPACE, _BREAK}
        & set(added_token.content.encode().translate(_BYTE_KINDS))
        for added_token in tokenizer.get_added_tokens_decoder().values()
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are unambiguous word boundaries, based on ASCII only."""
    kinds = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
    is_visible = (kinds >= _LETTER) & (kinds <= _VISIBLE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (kinds[1:] >= _SPACE) | (
        kinds[:-1] == _LETTER
    ) & (kinds[1:] == _STOP)
    # A space attaches to the following word, and a single newline is a separate word.
    is_boundary[:-2] |= (kinds[:-1] == _SPACE) & is_visible[1:]
    is_boundary[2:-1] |= is_visible[:-2] & (kinds[1:-1] == _BREAK) & is_visible[2:]
    return is_boundary
