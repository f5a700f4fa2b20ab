"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, including extra ones. Empty input yields an empty result.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR [--resume]``.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.llm.corpus import store
from dipstick.llm.exact_dedup import drop_exact_duplicates
from dipstick.llm.jaccard_join import drop_near_duplicates
from dipstick.llm.packing import assemble_sequences, pack_documents
from dipstick.llm.pii import redact_personal_data
from dipstick.llm.queries import read_table, toxicity_model
from dipstick.llm.stages import publish_stages
from dipstick.llm.tokenizing import get_tokenizer_path
from dipstick.llm.toxicity import drop_toxic
from dipstick.session import create_session_builder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Null text is scored as empty."""
    return drop_toxic(docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each cluster.

    Uses 5-word shingles and a Jaccard similarity threshold of 0.8. Texts without words never match.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", F.coalesce(length, "n_chars"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign their pieces to 4096-token sequences. Null text yields only the EOS token."""
    pieces = pack_documents(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=4096
    )
    checksum = F.crc32("packed_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "packed_ids",
    )


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Publish each stage's result under its name, and the assembled training sequences as sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="holds documents.parquet and labels.parquet",
    )
    parser.add_argument("out_dir", metavar="OUT_DIR")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a run on the same input finished",
    )
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dipstick").setLevel(logging.INFO)
    stages = [
        *STAGES,
        ("sequences", lambda spark, pieces, sf_dir: assemble_sequences(pieces)),
    ]
    publish_stages(
        create_session_builder("corpus pipeline").getOrCreate(), stages, **vars(args)
    )


if __name__ == "__main__":
    main()
