"""Tests for encoding, decoding, token files and packing, using the tokenizer libraries as the reference."""

import base64
import json
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dipstick.llm import byte_bpe, range_coder, tokenizing
from dipstick.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from dipstick.llm.token_files import (
    Block,
    CorruptBlockError,
    read_token_files,
    write_token_files,
)
from dipstick.llm.tokenizing import Encoder, read_definition, get_tokenizer_path
from dipstick.session import settings as session_settings
from tests.llm.corpora import (
    collect_row_counts,
    id_order,
    make_edge_case_rows,
    generate_text,
    create_documents_df,
)

RANKS = "byte_bpe_multi_50k.tiktoken"
BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "   \n\n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000aAstld019''.,<!_ÀÉßÿ×İΣ\u0301\u0338漢🙂"


@cache
def library(name: str):
    """Return the reference encode function for a tokenizer file, backed by tiktoken or Hugging Face tokenizers."""
    if name == RANKS:
        lines = map(
            bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines()
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str) -> Encoder:
    return Encoder(
        (byte_bpe.load_vocabulary if name == RANKS else read_definition)(
            get_tokenizer_path(name)
        )
    )


def encode_texts(text_encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [RANKS, BYTES, WORDS])
@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.text(EDGE_CASE_CHARS, max_size=40) | st.text(max_size=20), max_size=6
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encode_texts(encoder(name), texts) == [library(name)(text) for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 40)
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 6)
    text_encoder = Encoder(read_definition(get_tokenizer_path(BYTES)))
    rng = random.Random(1)
    for text in (generate_text(rng, rng.choice([1, 3, 5, 500])) for _ in range(200)):
        assert (
            encode_texts(text_encoder, [text])
            == encode_texts(text_encoder, [text])
            == [library(BYTES)(text)]
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(read_definition(get_tokenizer_path(BYTES)))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    expected = Tokenizer.from_str(json.dumps(definition)).encode("one, two").ids
    assert encode_texts(Encoder(json.dumps(definition)), ["", "one, two"]) == [
        [],
        expected,
    ]


def test_round_trip_of_edge_case_rows_matches_tiktoken(spark):
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    expected = Counter(
        (doc_id, len(ids := library(RANKS)(text)), pack_token_ids(ids), text.encode())
        for doc_id, text in texts
    )
    actual = byte_bpe.round_trip(
        create_documents_df(spark, make_edge_case_rows()), get_tokenizer_path(RANKS)
    ).collect()
    assert Counter(row[:4] for row in actual) == expected
    assert all(row.n_split_tokens == 0 for row in actual if row.bytes.isascii())
    assert all(row.n_split_tokens > 0 for row in actual if "👩".encode() in row.bytes)


def test_offsets_match_reference_and_decoding_restores_text(spark):
    rows = [(1, "naïve 🙂 漢字  x\n"), (2, None), (3, "👩‍👩‍👧")]
    tokens_df = byte_bpe.encode(
        create_documents_df(spark, rows, 1), get_tokenizer_path(BYTES)
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTES))
    for row in tokens_df.collect():
        expected = tokenizer.encode(dict(rows)[row.doc_id] or "")
        assert (row.ids, [tuple(span) for span in row.offsets]) == (
            expected.ids,
            expected.offsets,
        )
    decoded = collect_row_counts(
        byte_bpe.decode(tokens_df, get_tokenizer_path(BYTES)), "doc_id", "text"
    )
    assert decoded == Counter((doc_id, text or "") for doc_id, text in rows)


def test_truncated_utf8_and_unknown_ids_decode_as_replacement_characters(spark):
    ids = library(BYTES)("a🙂")
    rows = [(1, ids[:-1]), (2, [ids[0], None, -5, 10**6]), (3, None)]
    tokens_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded = {
        row.doc_id: row
        for row in byte_bpe.decode(tokens_df, get_tokenizer_path(BYTES)).collect()
    }
    assert [decoded[doc_id].text for doc_id in (1, 2, 3)] == ["a�", "a���", ""]
    assert "a🙂".encode().startswith(decoded[1].bytes) and len(decoded[1].bytes) > 1


@pytest.mark.parametrize(
    ("count", "vocabulary"),
    [(1, 1), (2, 3), (513, 2), (5000, 50_257), (70_001, 1 << 19)],
)
def test_range_coder_round_trip(count, vocabulary):
    rng = np.random.default_rng(count)
    uniform_ids = rng.integers(vocabulary, size=count)
    skewed_ids = rng.zipf(1.3, count) % vocabulary
    for ids in (uniform_ids, skewed_ids, np.full(count, vocabulary - 1)):
        assert (
            range_coder.decompress(
                range_coder.compress(ids, vocabulary), count, vocabulary
            )
            == ids
        ).all()


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    first, second = rng.integers(32, size=(2, 100_000))

    def measure_bits_per_token(*columns: np.ndarray) -> float:
        return (
            8
            * len(range_coder.compress(np.column_stack(columns).ravel(), 50_257))
            / (len(first) * len(columns))
        )

    baseline_bits = measure_bits_per_token(
        first, 32 + second, 64 + rng.integers(32, size=len(first))
    )
    assert baseline_bits < np.log2(96) + 0.4
    assert measure_bits_per_token(first, 32 + second, 64 + second) < baseline_bits - 1.8
    assert (
        measure_bits_per_token(first, 32 + second, 64 + (first ^ second))
        < baseline_bits - 1.8
    )


def test_detects_block_corruption():
    serialized = Block(
        pa.array([4, None]), np.array([30, 20]), np.arange(50, dtype="<u4")
    ).to_bytes(64)
    assert Block.from_bytes(serialized).doc_ids.to_pylist() == [4, None]
    # Deliberately corrupt the block by flipping one bit in each byte in turn.
    bit_flipped = [
        serialized[:pos] + bytes([serialized[pos] ^ 1]) + serialized[pos + 1 :]
        for pos in range(len(serialized))
    ]
    for corrupted in [*bit_flipped, serialized[:-1], b""]:
        with pytest.raises(CorruptBlockError):
            Block.from_bytes(corrupted)


def test_token_files_preserve_all_rows_in_id_order_across_shards_and_blocks(
    spark, out_dir
):
    rng = random.Random(2)
    rows = make_edge_case_rows() + [
        (n, generate_text(rng, rng.randrange(100)))
        for n in rng.sample(range(10, 999), 80)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            create_documents_df(spark, rows),
            out_dir,
            get_tokenizer_path(BYTES),
            end_id=2,
            block_tokens=700,
        )
    blocks_per_shard = collect_row_counts(spark.read.parquet(out_dir), "shard")
    assert len(blocks_per_shard) > 4 and max(blocks_per_shard.values()) > 1
    actual = read_token_files(spark, out_dir).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in sorted(rows, key=id_order)
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual), initial=0)
    )[:-1]
    expected = Counter(
        (doc_id, pack_token_ids([*library(BYTES)(text or ""), 2]))
        for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.packed_ids) for row in actual) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_best_fit_matches_linear_search_of_open_bins(sizes, max_open_bins):
    packer, free_capacities, bin_loads = BestFitPacker(20, max_open_bins), [], Counter()
    for size in sizes:
        best_capacity = min(
            (capacity for capacity in free_capacities if capacity >= size), default=20
        )
        bin_id, offset = packer.place(size)
        assert offset == 20 - best_capacity == bin_loads[bin_id]
        bin_loads[bin_id] += size
        if best_capacity < 20:
            free_capacities.remove(best_capacity)
        if best_capacity > size:
            free_capacities = [
                *sorted(free_capacities)[len(free_capacities) == max_open_bins :],
                best_capacity - size,
            ]


def test_packing_is_lossless_contiguous_and_near_optimal(spark):
    rng = random.Random(3)
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(rng, rng.randrange(150))) for n in range(400)
    ]
    rows += [(600, "a " * 255), (601, "a " * 256)]
    pieces_df = pack_documents(
        create_documents_df(spark, rows),
        get_tokenizer_path(WORDS),
        end_id=1,
        capacity=256,
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*library(WORDS)(text or ""), 1]
        expected.update(
            (doc_id, start // 256, start, pack_token_ids(ids[start : start + 256]))
            for start in range(0, len(ids), 256)
        )
    actual = sorted(pieces_df.collect(), key=lambda row: row.offset)
    assert (
        Counter((row.doc_id, row.piece, row.start, row.packed_ids) for row in actual)
        == expected
    )

    sequences = defaultdict(bytes)
    for row in actual:
        assert (4 * row.offset, 4 * row.length) == (
            len(sequences[row.sequence_id]),
            len(row.packed_ids),
        )
        sequences[row.sequence_id] += row.packed_ids
    assert max(map(len, sequences.values())) == 4 * 256
    assert len(sequences) <= sum(row.length for row in actual) / 256 * 1.02
    assert (
        dict(
            assemble_sequences(pieces_df).select("sequence_id", "packed_ids").collect()
        )
        == sequences
    )


def test_empty_table(spark, out_dir):
    empty_df = create_documents_df(spark, [])
    write_token_files(empty_df, out_dir, get_tokenizer_path(BYTES), end_id=2)
    assert read_token_files(spark, out_dir).count() == 0
    assert byte_bpe.round_trip(empty_df, get_tokenizer_path(BYTES)).count() == 0
    assert pack_documents(empty_df, get_tokenizer_path(WORDS), end_id=1).count() == 0
