"""Byte-level BPE encoding and decoding with the tokenizers library over Arrow batches.

The library operates on characters, so each byte is mapped to a printable character. Decoding inverts
that mapping. A token may contain a partial character, so bytes are concatenated before UTF-8 decoding.
"""

import base64
import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from dipstick.llm.arrays import (
    binary_array,
    split_ranges_by_size,
    flatten_binary_array,
    list_array,
    lengths_to_offsets,
    slice_text_batches,
)
from dipstick.llm.corpus import (
    Batches,
    ColumnBatches,
    document_id,
    map_batches,
    select_texts,
)
from dipstick.llm.tokenizing import BYTE_TO_CHARACTER, encoder_for, read_definition

CHARACTER_TO_BYTE = {character: value for value, character in BYTE_TO_CHARACTER.items()}

_REPLACEMENT = "\ufffd".encode()
_IDS_PER_SLICE = 1 << 20


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids`` and code point ``offsets`` (end exclusive).

    The vocabulary is a tokenizers JSON file or a ``.tiktoken`` rank file. When a character is split across
    tokens, each token's span covers the whole character. Null or empty text yields no tokens.
    """
    definition = load_vocabulary(vocabulary_path)

    def encode_batches(batches: Batches) -> ColumnBatches:
        for batch in slice_text_batches(batches):
            ids, offsets = encoder_for(definition).encode(batch["text"])
            text_starts = np.repeat(
                lengths_to_offsets(pc.utf8_length(batch["text"]).to_numpy())[:-1],
                np.diff(offsets),
            )
            bounds = [
                (pos - text_starts).astype(np.int32)
                for pos in _get_byte_table(definition).character_spans(ids)
            ]
            spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
            yield batch["doc_id"], list_array(
                ids.astype(np.int32), offsets
            ), list_array(spans, offsets)

    return map_batches(
        select_texts(docs),
        encode_batches,
        "doc_id long, ids array<int>, offsets array<struct<start: int, end: int>>",
    )


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id``, the raw ``bytes`` and the decoded ``text``.

    Incomplete characters, null IDs and out-of-vocabulary IDs become U+FFFD in the text.
    A null ``ids`` array decodes as empty.
    """
    definition = load_vocabulary(vocabulary_path)

    def decode_batches(batches: Batches) -> ColumnBatches:
        for batch in batches:
            ids = batch["ids"].flatten().fill_null(-1).to_numpy().astype(np.uint32)
            offsets = lengths_to_offsets(
                pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            )
            for start, stop in split_ranges_by_size(offsets, _IDS_PER_SLICE):
                bounds = offsets[start : stop + 1]
                decoded = _get_byte_table(definition).decode(
                    ids[bounds[0] : bounds[-1]], bounds - bounds[0]
                )
                yield batch["doc_id"][start:stop], decoded

    token_ids = encoded.select(
        document_id(), F.col("ids").cast("array<int>").alias("ids")
    )
    decoded = map_batches(token_ids, decode_batches, "doc_id long, bytes binary")
    return decoded.withColumn("text", F.make_valid_utf8(F.col("bytes").cast("string")))


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``n_tokens``, ``packed_ids`` and the decoded ``bytes``.

    ``packed_ids`` are little-endian unsigned 32-bit integers. ``n_split_tokens`` counts the tokens whose
    character span overlaps the previous token's. Null or empty text yields no tokens.
    """
    definition = load_vocabulary(vocabulary_path)

    def round_trip_batches(batches: Batches) -> ColumnBatches:
        for batch in slice_text_batches(batches):
            ids, offsets = encoder_for(definition).encode(batch["text"])
            table = _get_byte_table(definition)
            starts, ends = table.character_spans(ids)
            n_split = np.diff(
                np.searchsorted(1 + np.flatnonzero(starts[1:] < ends[:-1]), offsets)
            )
            yield batch["doc_id"], np.diff(offsets), binary_array(
                ids, offsets
            ), table.decode(ids, offsets), n_split

    schema = "doc_id long, n_tokens long, packed_ids binary, bytes binary, n_split_tokens long"
    return map_batches(select_texts(docs), round_trip_batches, schema)


def load_vocabulary(path: str) -> str:
    """Load a byte-level vocabulary as a tokenizers JSON definition, converting ``.tiktoken`` rank files."""
    if path.endswith(".tiktoken"):
        return _definition_from_ranks(Path(path).read_bytes())
    definition = read_definition(path)
    if (json.loads(definition).get("decoder") or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level vocabulary.")
    return definition


@lru_cache(maxsize=1)
def _definition_from_ranks(content: bytes) -> str:
    """Convert tiktoken ranks to a tokenizers JSON definition.

    tiktoken merges the adjacent pair that forms the lowest-ranked token, so every valid split
    of a token becomes a merge rule.
    """
    lines = (line.split() for line in content.splitlines() if line.strip())
    ranks = {
        base64.b64decode(token)
        .decode("latin-1")
        .translate(BYTE_TO_CHARACTER): int(rank)
        for token, rank in lines
    }
    merges = [
        (token[:split_index], token[split_index:])
        for token in sorted(ranks, key=ranks.get)
        for split_index in range(1, len(token))
        if token[:split_index] in ranks and token[split_index:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


class _ByteTable:
    """Lookup table from token ID to bytes, with one extra fallback entry for unknown IDs."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        by_id = {
            token_id: token.translate(CHARACTER_TO_BYTE).encode("latin-1")
            for token, token_id in vocab.items()
        }
        by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        tokens = [
            by_id.get(token_id, _REPLACEMENT) for token_id in range(max(by_id) + 2)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._characters_begun = np.array(
            [sum(byte & 0xC0 != 0x80 for byte in token) for token in tokens]
        )
        self._continues_character = np.array(
            [b"\x80" <= token < b"\xc0" for token in tokens]
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        data, token_offsets = flatten_binary_array(
            self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        )
        return binary_array(data, token_offsets[offsets])

    def character_spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets, relative to the first token."""
        char_offsets = lengths_to_offsets(self._characters_begun[ids])
        return char_offsets[:-1] - self._continues_character[ids], char_offsets[1:]


@lru_cache(maxsize=1)
def _get_byte_table(definition: str) -> _ByteTable:
    return _ByteTable(definition)
