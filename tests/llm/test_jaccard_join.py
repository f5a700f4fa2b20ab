import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from dipstick.llm import jaccard_join
from dipstick.llm.components import local_components, merge_labels
from dipstick.llm.jaccard_join import (
    drop_near_duplicates,
    link_counts,
    similarity_components,
)
from tests.llm.corpora import (
    collect_row_counts,
    make_edge_case_rows,
    generate_text,
    create_documents_df,
)


def build_shingle_sets(rows, shingle_words: int) -> list[frozenset]:
    words_per_doc = [
        re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()) for _, text in rows
    ]
    starts_per_doc = [
        range(max(len(words) - shingle_words + 1, bool(words)))
        for words in words_per_doc
    ]
    return [
        frozenset(tuple(words[start : start + shingle_words]) for start in starts)
        for words, starts in zip(words_per_doc, starts_per_doc)
    ]


def meets_jaccard_threshold(left: frozenset, right: frozenset, percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def brute_force(rows, shingle_words: int, percent: int) -> Counter:
    shingle_sets, labels = build_shingle_sets(rows, shingle_words), list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(shingle_sets[i], shingle_sets[j], percent):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labelled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    min_id_by_label = dict(sorted(labelled_ids, reverse=True))
    return Counter(
        (doc_id, len(shingles), min_id_by_label.get(label))
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(3)
        ).split()
    return " ".join(words)


def make_near_duplicate_rows():
    """Return clusters near the similarity threshold, a chain of overlapping texts, nested prefixes and boilerplate."""
    rng = random.Random(11)
    base_text = generate_text(rng, 100)
    boilerplate = generate_text(rng, 30)
    source_words = generate_text(rng, 400).split()
    texts = [apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(120)]
    texts += [" ".join(source_words[start : start + 66]) for start in range(0, 330, 4)]
    texts += [" ".join(source_words[::-1][:size]) for size in range(1, 140, 2)]
    texts += [
        f"{boilerplate}\n{generate_text(rng, rng.randrange(12))}" for _ in range(60)
    ]
    texts += [
        apply_random_edits(rng, text, rng.randrange(4))
        for _ in range(40)
        for text in [generate_text(rng, rng.randint(20, 150))] * 3
    ]
    texts += ["Ab  c", "aB\tC ", "É", "é", "ab c d"]
    return (
        list(zip(rng.sample(range(100, 9999), len(texts)), texts))
        + make_edge_case_rows()
    )


@pytest.mark.parametrize(
    ("shingle_words", "percent", "group_tokens"),
    [(4, 85, 1 << 17), (5, 80, 3000), (1, 50, 1)],
)
def test_components_match_all_pairs_comparison(
    spark, shingle_words, percent, group_tokens
):
    components_df = similarity_components(
        create_documents_df(spark, make_near_duplicate_rows()),
        shingle_words,
        percent,
        group_tokens,
    )
    assert collect_row_counts(components_df) == brute_force(
        make_near_duplicate_rows(), shingle_words, percent
    )


def test_links_between_distinct_shingle_sets_are_counted_once(spark):
    shingle_sets = build_shingle_sets(make_near_duplicate_rows(), 5)
    counts = [
        sum(
            meets_jaccard_threshold(shingles, other, 80)
            for other in set(shingle_sets) - {shingles}
        )
        for shingles in shingle_sets
    ]
    expected = Counter(
        (doc_id, count)
        for (doc_id, _), count in zip(make_near_duplicate_rows(), counts)
    )
    assert (
        collect_row_counts(
            link_counts(
                create_documents_df(spark, make_near_duplicate_rows()),
                group_tokens=5000,
            )
        )
        == expected
    )


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_component(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    rows = [
        (2, make_text("a", 100)),
        (3, make_text("a", 80)),
        (None, make_text("a", 90)),
        (4, make_text("b", 100)),
        (5, make_text("b", 79)),
    ]
    docs = create_documents_df(spark, [*rows, rows[0], (6, None), (7, " ")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [rows[0], *rows[3:], (6, None), (7, " ")]
    )


def test_large_near_duplicate_cluster_needs_no_candidate_expansion(spark, monkeypatch):
    base_text = generate_text(random.Random(1), 150)
    captured_dfs = []
    original_openings = jaccard_join._openings
    monkeypatch.setattr(
        jaccard_join,
        "_openings",
        lambda *args: captured_dfs.append(original_openings(*args)) or captured_dfs[0],
    )
    docs = create_documents_df(
        spark, [(doc_id, f"{base_text} visitor {doc_id}") for doc_id in range(3000)]
    )
    assert collect_row_counts(
        similarity_components(docs, group_tokens=20_000), "component_id"
    ) == {(0,): 3000}
    assert captured_dfs[0].count() == 0


def test_merges_labels_in_path_and_star_graphs(spark):
    edges_df = spark.range(60).selectExpr(
        "if(id < 30, id, 100) AS left", "if(id < 30, id + 1, id + 20) AS right"
    )
    label_by_node = dict(
        merge_labels(
            spark.range(102).selectExpr("id", "id AS label"), edges_df
        ).collect()
    )
    left, right = np.array(edges_df.collect()).T
    roots = local_components(102, left, right).tolist()
    assert roots == [0] * 31 + list(range(31, 50)) + [50] * 30 + [
        *range(80, 100),
        50,
        101,
    ]
    label_root_pairs = {(label_by_node[node], root) for node, root in enumerate(roots)}
    assert len(set(label_by_node.values())) == len(label_root_pairs) == len(set(roots))


def test_empty_table(spark):
    assert similarity_components(create_documents_df(spark, [])).count() == 0
