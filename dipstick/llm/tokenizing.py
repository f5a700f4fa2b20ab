"""Tokenize Arrow batches with the tokenizers library, caching token ids per distinct word."""

import json
import os
import re
import string
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dipstick.llm.arrays import binary_array, flatten_binary_array, concat_ranges

# Token ids are always serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Byte-level BPE alphabet: printable Latin-1 bytes map to themselves, the rest to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [value for value in range(256) if value not in _PRINTABLE]
BYTE_TO_CHARACTER = {value: value for value in _PRINTABLE} | {
    value: 256 + n for n, value in enumerate(_UNPRINTABLE)
}

# The word cache uses at most 64 MB per Python worker, including its hash table.
_REMEMBERED_WORDS = 1_200_000
_BYTES_PER_ITEM = 16
_SLOT_BITS = 22
_PLACE_FACTORS = np.random.default_rng(0).integers(2**64, size=64, dtype=np.uint64)

# A matching word is a single pre-token, already normalized except for case, so it can go straight to the BPE model.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Pre-tokenizers and normalizers known not to operate across the boundaries from ``word_offsets``.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_SPLITTERS = [
    _BYTE_LEVEL,
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
    },
]
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def _byte_flags(first: bytes, second: bytes) -> bytes:
    return bytes((value in first) + 2 * (value in second) for value in range(256))


# A word boundary falls between adjacent bytes that share a flag bit: before whitespace or before punctuation.
_MAY_END_WORD = _byte_flags(
    bytes(range(0x21, 0xC0)), (string.ascii_letters + string.digits).encode()
)
_MAY_START_WORD = _byte_flags(string.whitespace.encode(), string.punctuation.encode())


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return str(Path(folder, name))


def read_definition(path: str) -> str:
    """Read a tokenizer's JSON definition. It is shipped with tasks, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


def word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return word offsets, splitting where whitespace begins or punctuation follows an ASCII letter or digit."""
    content = data.tobytes()
    end_flags, start_flags = (
        np.frombuffer(content.translate(flags), np.uint8)
        for flags in (_MAY_END_WORD, _MAY_START_WORD)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (end_flags[:-1] & start_flags[1:]) != 0
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)]
    ] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _ByteArena:
    """Fixed-capacity storage for byte strings. Entry 0 is the empty string."""

    def __init__(self):
        self._data = np.zeros(_REMEMBERED_WORDS * _BYTES_PER_ITEM, np.uint8)
        self._offsets = np.zeros(_REMEMBERED_WORDS + 1, np.int32)
        self.count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return (
            pa.Array.from_buffers(pa.binary(), self.count, buffers)
            .take(indices)
            .cast(pa.large_binary())
        )

    def fits(self, items: pa.Array) -> bool:
        end = int(self._offsets[self.count]) + len(flatten_binary_array(items)[0])
        return self.count + len(items) < len(self._offsets) and end <= len(self._data)

    def extend(self, items: pa.Array) -> None:
        (data, offsets), start = flatten_binary_array(items), self._offsets[self.count]
        self._data[start : start + len(data)] = data
        self._offsets[self.count : self.count + len(offsets)] = start + offsets
        self.count += len(items)


class _WordCache:
    """Direct-mapped cache of packed token ids by word, with batch lookups. A hash collision overwrites the slot."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode
        self._words = _ByteArena()
        self._ids = _ByteArena()
        self._entries = np.zeros(1 << _SLOT_BITS, np.int32)

    def packed_ids(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(words)
        positions = concat_ranges(np.zeros(len(words), np.int64), np.diff(offsets))
        slots = np.add.reduceat(
            data * _PLACE_FACTORS[positions & 63], offsets[:-1]
        ) >> np.uint64(64 - _SLOT_BITS)
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._words.take(entries), words)
        new_words = words.filter(is_miss)
        encoded = map(self._encode, new_words.cast(pa.string()).to_pylist())
        new_ids = pa.array(
            [pack(f"<{len(ids)}I", *ids) for ids in encoded], pa.large_binary()
        )
        result = pc.replace_with_mask(self._ids.take(entries), is_miss, new_ids)
        self._remember(slots[np.flatnonzero(is_miss)], new_words, new_ids)
        return result

    def _remember(self, slots: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        """Cache the words if they fit. Otherwise evict the newest entries, since frequent words are seen early."""
        if self._words.fits(words) and self._ids.fits(ids):
            self._entries[slots] = self._words.count + np.arange(len(words))
            self._words.extend(words)
            self._ids.extend(ids)
        else:
            self._words.count = self._ids.count = (
                self._words.count - self._words.count // 8
            )
            self._entries[self._entries >= self._words.count] = 0


class Encoder:
    """Batch equivalent of ``encode(text, add_special_tokens=False)`` that treats special tokens as plain text.

    If the tokenizer handles words independently, token ids are stored per word in a bounded
    cache. Otherwise each text is encoded whole.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        config = json.loads(definition)
        self._by_word = _treats_words_independently(config)
        self._lowers = {"type": "Lowercase"} in _get_normalizers(config)
        self._keeps_blanks = config.get("pre_tokenizer") == _BYTE_LEVEL
        self._cache = _WordCache(self._ids)
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        data, text_offsets = flatten_binary_array(texts)
        boundaries = (
            word_offsets(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = binary_array(data, boundaries).dictionary_encode()
        packed, word_starts = flatten_binary_array(
            self._cache.packed_ids(words.dictionary).take(words.indices)
        )
        ids = packed.view(ID_TYPE)
        offsets = (
            word_starts[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids(self, word: str) -> list[int]:
        if not (self._by_word and _PLAIN_WORD.fullmatch(word)):
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        pre_token = word if self._keeps_blanks else word.lstrip()
        byte_level_text = (
            (pre_token.lower() if self._lowers else pre_token)
            .encode()
            .decode("latin-1")
            .translate(BYTE_TO_CHARACTER)
        )
        return [token.id for token in self._model.tokenize(byte_level_text)]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this Python worker's cached encoder, which is reused by successive tasks."""
    return Encoder(definition)


def _get_normalizers(definition: dict) -> list[dict]:
    normalizer = definition.get("normalizer")
    return normalizer.get("normalizers", [normalizer]) if normalizer else []


def _treats_words_independently(definition: dict) -> bool:
    return (
        definition.get("pre_tokenizer") in _LOCAL_SPLITTERS
        and all(step in _LOCAL_NORMALIZERS for step in _get_normalizers(definition))
        and all(token["special"] for token in definition.get("added_tokens", []))
        and not definition["model"].get("dropout")
    )
