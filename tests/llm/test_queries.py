"""End-to-end tests for the queries and the corpus pipeline on full tables."""

import hashlib
import random
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dipstick.llm import queries
from dipstick.llm.corpus import store
from dipstick.llm.queries_sql import (
    EXACT_DUPLICATE_GROUPS,
    JACCARD_COMPONENTS,
    QUALITY_COUNTS,
)
from tests.llm.corpora import (
    collect_row_counts,
    make_edge_case_rows,
    generate_text,
    create_documents_df,
)
from tests.llm.test_suffix_dedup import brute_force
from tests.llm.test_tokens import BYTES, RANKS, WORDS, library, pack_token_ids
from tests.llm.test_toxicity import generate_labelled_texts, create_labels_df


@pytest.fixture(scope="module")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.execute(sql).fetchall()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, EXACT_DUPLICATE_GROUPS),
        (queries.jaccard_join, JACCARD_COMPONENTS),
    ],
    ids=["exact_dedup", "jaccard_join"],
)
def test_query_matches_reference_sql(spark, corpus, query, sql):
    assert collect_row_counts(query(spark, corpus)) == Counter(run_sql(sql, corpus))


def test_quality_counts_match_reference_sql(spark, corpus):
    assert collect_row_counts(
        queries.quality_cascade(spark, corpus).drop("kept")
    ) == Counter(run_sql(QUALITY_COUNTS, corpus))


def test_suffix_array_dedup_matches_brute_force(spark, corpus):
    expected = brute_force(
        run_sql("SELECT doc_id, text FROM documents", corpus), 400, keep_first=False
    )
    expected_summaries = Counter(
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest()) for row in expected
    )
    assert (
        collect_row_counts(queries.suffix_array_dedup(spark, corpus))
        == expected_summaries
    )


def test_token_queries_match_reference_tokenizers(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    documents = run_sql(
        "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id", data_dir
    )

    expected_digests = Counter(
        (
            doc_id,
            hashlib.sha256(pack_token_ids(library(RANKS)(text))).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in documents
    )
    assert (
        collect_row_counts(
            queries.byte_bpe_round_trip(spark, data_dir),
            "doc_id",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected_digests
    )

    byte_bpe_ids = {doc_id: [*library(BYTES)(text), 2] for doc_id, text in documents}
    starts = accumulate(map(len, byte_bpe_ids.values()), initial=0)
    expected_file_rows = Counter(
        (doc_id, next(starts), len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, ids in byte_bpe_ids.items()
    )
    assert (
        collect_row_counts(queries.token_file_round_trip(spark, data_dir))
        == expected_file_rows
    )

    word_bpe_ids = {doc_id: [*library(WORDS)(text), 1] for doc_id, text in documents}
    pieces = queries.best_fit_packing(spark, data_dir).collect()
    piece_starts = [
        (doc_id, start)
        for doc_id, ids in word_bpe_ids.items()
        for start in range(0, len(ids), 4096)
    ]
    expected_pieces = [
        (
            doc_id,
            start,
            zlib.crc32(pack_token_ids(word_bpe_ids[doc_id][start : start + 4096])),
        )
        for doc_id, start in piece_starts
    ]
    assert (
        sorted((piece.doc_id, piece.start, piece.ids_crc32) for piece in pieces)
        == expected_pieces
    )
    assert (
        len({piece.sequence_id for piece in pieces})
        < sum(map(len, word_bpe_ids.values())) / 4096 + 2
    )


def test_pii_spans_are_ordered_by_kind_then_start(spark, tmp_path):
    # The email address, IP address and password are synthetic.
    create_documents_df(
        spark, [(1, "é 10.0.0.1 a@example.org password=hunter2024"), (2, None)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    rule_based_spans = "email:11:24,ip:2:10"
    assert collect_row_counts(queries.personal_data_spans(spark, str(tmp_path))) == {
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(rule_based_spans.encode()).hexdigest(),
            f"{rule_based_spans},secret:34:44",
        ): 1,
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""): 1,
    }


def test_toxicity_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = (
        scored_df.where("held_out").select("quality", "toxic", "predicted").collect()
    )
    assert sum(row.toxic == row.predicted for row in held_out) >= 0.98 * len(held_out)
    # Exclude low-quality documents: some are labelled toxic but no longer contain any abusive words.
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in held_out if row.quality
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_quality_rules_agree_with_labels(spark, corpus):
    quality_df = queries.quality_cascade(spark, corpus).join(
        queries.read_table(spark, corpus, "labels"), "doc_id"
    )
    confusion_matrix = collect_row_counts(
        quality_df.where("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def run_pipeline_stages(spark, docs, data_dir: str) -> dict:
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = store(stage(spark, docs, data_dir))
    return outputs


def test_each_stage_applies_its_transform_and_preserves_schema(spark, tmp_path):
    texts, toxic_labels = zip(*generate_labelled_texts(4, 300))
    create_labels_df(spark, list(enumerate(toxic_labels, 100))).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    original = generate_text(random.Random(5), 200)
    # The email address is synthetic.
    injected_rows = [
        (20, original),
        (21, original.replace(" ", "\n")),
        (22, f"{original} more"),
        (23, "mail a@example.org"),
    ]
    docs = create_documents_df(
        spark, [*enumerate(texts, 100), *injected_rows, *make_edge_case_rows()]
    ).withColumn("n_chars", F.length("text"))
    outputs = run_pipeline_stages(spark, docs, str(tmp_path))

    id_counts = [collect_row_counts(df, "doc_id") for df in (docs, *outputs.values())]
    assert id_counts[0] - id_counts[1] == {
        (doc_id,): 1 for doc_id in range(100, 400, 5)
    }
    assert id_counts[1] - id_counts[2] == {(21,): 1, (2,): 1, (5,): 1, (None,): 2}
    assert id_counts[2] - id_counts[3] == {(22,): 1}
    assert (
        id_counts[3]
        == id_counts[4]
        == collect_row_counts(outputs["packing"].where("piece = 0"), "doc_id")
    )
    assert collect_row_counts(
        outputs["personal_data"].where("doc_id = 23"), "text", "n_chars"
    ) == {("mail [EMAIL]", 12): 1}
    assert all(df.dtypes == docs.dtypes for df in list(outputs.values())[:-1])


def test_pipeline_on_empty_tables(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_labels_df(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
