import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dipstick.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_row_counts,
    id_order,
    make_edge_case_rows,
    create_documents_df,
)


def brute_force(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=id_order):
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def make_skewed_rows():
    hot_key_rows = [
        (100 + n // 2, "hot" + " \t\n"[n % 3] * (1 + n % 2) + "text") for n in range(90)
    ]
    variant_rows = [
        (300, "a b"),
        (301, "a  b"),
        (302, " a b"),
        (303, "A b"),
        (304, "a b"),
        (None, "hot text"),
    ]
    return (
        make_edge_case_rows()
        + hot_key_rows
        + variant_rows
        + [(400 + n, f"text {n % 70}") for n in range(100)]
    )


@pytest.mark.parametrize("counters", [None, 1, 5])
def test_duplicate_groups_are_independent_of_heavy_hitter_detection(spark, counters):
    assert collect_row_counts(
        exact_duplicates(create_documents_df(spark, make_skewed_rows()), counters)
    ) == brute_force(make_skewed_rows())


@pytest.mark.parametrize("counters", [None, 5])
def test_deduplication_keeps_one_complete_row_per_group(spark, counters):
    docs = create_documents_df(spark, make_skewed_rows())
    deduplicated_df = drop_exact_duplicates(docs, counters)
    assert deduplicated_df.columns == docs.columns
    rows = deduplicated_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in brute_force(make_skewed_rows()) if row[3]
    )
    assert all(
        row[:2] in make_skewed_rows()
        and row[2:] == ("theirs",) * len(CONFLICTING_COLUMNS)
        for row in rows
    )


def test_only_verified_heavy_hitters_are_broadcast_after_tree_aggregation(spark):
    digest = (
        F.when(F.col("id") % 3 == 1, "hot")
        .otherwise((F.col("id") % 500).cast("string"))
        .cast("binary")
    )
    digests_df = spark.range(3000, numPartitions=70).select(
        F.col("id").alias("doc_id"), digest.alias("digest")
    )
    heavy_hitters_df = find_heavy_hitters(
        digests_df.withColumn("serial", F.col("doc_id")), counters=8
    )
    assert collect_row_counts(heavy_hitters_df, "digest", "keep_id", "group_size") == {
        (b"hot", 1, 1000): 1
    }


def test_misra_gries_respects_size_and_error_bounds():
    rng = random.Random(1)
    stream = [b"%d" % rng.paretovariate(0.7) for _ in range(5000)]
    batches = pa.table({"digest": stream, "weight": [1] * len(stream)}).to_batches(100)
    summary = dict(zip(*misra_gries(batches, 10).to_pydict().values()))
    assert len(summary) <= 10
    assert all(
        0 <= count - summary.get(digest, 0) <= 5000 / 11
        for digest, count in Counter(stream).items()
    )


def test_empty_table(spark):
    assert (
        exact_duplicates(create_documents_df(spark, [])).count()
        == drop_exact_duplicates(create_documents_df(spark, [])).count()
        == 0
    )
