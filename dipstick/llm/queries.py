"""Queries that run each operator with its production parameters on a directory's full ``documents`` table.

Large outputs are reported as digests, which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.llm.byte_bpe import round_trip
from dipstick.llm.chunk_dedup import remove_repeated_chunks
from dipstick.llm.exact_dedup import exact_duplicates
from dipstick.llm.jaccard_join import similarity_components
from dipstick.llm.packing import pack_documents
from dipstick.llm.pii import find_personal_data
from dipstick.llm.pii_candidates import DETERMINISTIC_RECOGNIZERS
from dipstick.llm.quality import BASE_RULES, evaluate_quality
from dipstick.llm.suffix_dedup import remove_repeated_substrings
from dipstick.llm.token_files import read_token_files, write_token_files
from dipstick.llm.tokenizing import get_tokenizer_path
from dipstick.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from dipstick.session import generate_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of every repeated 400-byte substring."""
    deduped_df = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=400, keep_first=False
    )
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for deterministic kinds."""
    deterministic_kinds = [recognizer.kind for recognizer in DETERMINISTIC_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in deterministic_kinds
        ),
        F.sha2(format_spans(filter_spans(*deterministic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with 4-word shingle Jaccard similarity >= 0.85."""
    return similarity_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, percent=85
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates after whitespace normalization."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the multilingual byte-level BPE ranks and decode it again."""
    ranks_path = get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return round_trip(read_table(spark, data_dir, "documents"), ranks_path).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
        "n_split_tokens",
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages whose content-defined chunks occur earlier in the corpus."""
    deduped_df = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        "text",
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as range-coded token files with EOS id 2, then read them back and summarize them."""
    path = generate_scratch_path(spark)
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer_path, end_id=2
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with EOS id 1 into sequences of at most 4096 tokens and return each piece's position."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces_df = pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_path,
        end_id=1,
        capacity=4096,
    )
    checksum = F.crc32("packed_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails either base rule, and whether it passes all rules."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    too_short, repetitive = (
        rule.rejects({name: F.col(name) for name in report}) for rule in BASE_RULES
    )
    evaluated_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), report=report
    )
    return evaluated_df.select(
        "doc_id", *report, (too_short | repetitive).alias("base_failed"), "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores_df = score_toxicity(
        docs, toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model, holding out the labels of a fixed 20% of document ids for evaluation."""
    return fit_toxicity(docs, labels.where(~_is_held_out()))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
