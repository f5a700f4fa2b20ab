from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dipstick.llm.stages import publish_stages
from dipstick.sinks.publication import Outputs
from tests.llm.corpora import collect_row_counts, create_documents_df


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    create_documents_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(4)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def make_drop_stage(doc_id: int, run_counts: Counter) -> tuple:
    def drop_document(spark, docs, data_dir):
        run_counts[doc_id] += 1
        return docs.where(F.col("doc_id") != doc_id)

    return f"without_{doc_id}", drop_document


def test_interrupted_run_resumes_after_last_completed_stage(spark, data_dir, out_dir):
    def interrupt_run(spark, docs, data_dir):
        raise InterruptedError

    run_counts = Counter()
    stages = [make_drop_stage(doc_id, run_counts) for doc_id in range(3)]
    with pytest.raises(InterruptedError):
        publish_stages(
            spark, [*stages[:2], ("without_2", interrupt_run)], data_dir, out_dir
        )
    assert collect_row_counts(
        publish_stages(spark, stages, data_dir, out_dir, resume=True), "doc_id"
    ) == {(3,): 1}
    assert run_counts == {0: 1, 1: 1, 2: 1}


def test_resume_recomputes_stage_when_upstream_is_republished(spark, data_dir, out_dir):
    run_counts = Counter()
    stages = [make_drop_stage(doc_id, run_counts) for doc_id in range(2)]
    publish_stages(spark, stages, data_dir, out_dir)
    publish_stages(spark, stages[:1], data_dir, out_dir)
    assert run_counts == {0: 2, 1: 1}
    publish_stages(spark, stages, data_dir, out_dir, resume=True)
    assert run_counts == {0: 2, 1: 2}


def test_cli_publishes_all_retained_tokens_as_sequences(spark, data_root, out_dir):
    corpus_pipeline.main([str(data_root / "sf0.001"), out_dir])
    outputs = Outputs(spark, out_dir)
    redacted_df, pieces_df, sequences_df = (
        outputs[name].read() for name in ("personal_data", "packing", "sequences")
    )
    assert collect_row_counts(
        sequences_df.select(F.inline("documents")).where("piece = 0"), "doc_id"
    ) == collect_row_counts(redacted_df, "doc_id")
    packed_by_sequence = dict(
        sequences_df.select("sequence_id", "packed_ids").collect()
    )
    assert 0 < max(map(len, packed_by_sequence.values())) <= 4 * 4096
    for piece in pieces_df.collect():
        assert (
            packed_by_sequence[piece.sequence_id][
                4 * piece.offset : 4 * (piece.offset + piece.length)
            ]
            == piece.packed_ids
        )
