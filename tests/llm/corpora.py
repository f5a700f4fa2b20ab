"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = (
    "ba do ki lu me no pra sti tor ven ül ça ño zy qua fen gor hil jun wex".split()
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row place variant digest serial keep_id group_size kept turn start length bucket ids score node tokens "
    "size words n_words spans toxic component_id predicted failed_rule"
).split() + ["dotted.name"]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words that are unlikely to contain repeated passages."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", "", ",", "."]) for word in words
    )


def make_edge_case_rows() -> Rows:
    """Return rows covering nulls, blanks, duplicate rows and IDs, extreme IDs, multibyte and very long text."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 120)
    shared_text = generate_text(rng, 100)
    unicode_text = "İstanbul ΟΔΟΣ e\u0301 漢字かな 🙂👩\u200d👧 \xa0 \u2003 x\x85y \x00\x1c it's <|endoftext|> \ufffd "
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "x"),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, generate_text(rng, 90)),
        (6, generate_text(rng, 80)),
        (None, shared_text),
        (None, None),
        (None, generate_text(rng, 70)),
        (-(2**63), unicode_text * 9),
        (2**63 - 1, shared_text),
        (7, "a" * 3000),
        (8, "line one\nline one\r\n\n\nLINE  one\x0b\x0c"),
        (9, generate_text(rng, 40_000)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Rows, num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    docs = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    docs = docs.repartition(num_partitions) if rows else docs
    return docs.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter for order-independent comparison that preserves duplicates."""
    return Counter(tuple(row) for row in df.select(*columns or df.columns).collect())


def id_order(row: tuple) -> tuple:
    """Return a sort key that orders rows by ID, nulls last."""
    return row[0] is None, row[0] or 0
