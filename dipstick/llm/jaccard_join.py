"""Exact n-gram Jaccard similarity self-join using a token-group matrix. A token is a 64-bit shingle hash.

1. Deduplicate identical sets, and prune those with too many unshared tokens to meet the threshold.
2. Bucket the remaining sets into *families* by their minimum hash, ignoring unusually rare tokens, and
   split families into bounded-size groups. Find the matches within each group and store its token union.
3. Build the matrix, an inverted index from each token to the families containing it. It bounds a set's
   overlap with any member of a family, so only families that could meet the threshold become candidates.
4. For each group in a candidate family, bound the overlap again using its token union, then compute it exactly.

All groups in a family share one pivot. Members connected to the pivot need no pairwise comparison across
groups, so a very large cluster of near-duplicates costs about the same per row as other data.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dipstick.llm.arrays import (
    distinct,
    list_array,
    lengths_to_offsets,
    slice_text_batches,
)
from dipstick.llm.components import local_components, merge_labels
from dipstick.llm.corpus import (
    DOCUMENT_KEY,
    Batches,
    ColumnBatches,
    wrap_row_in_struct,
    document_key,
    select_keyed_texts,
    map_batches,
    store,
)
from dipstick.llm.shingles import TokenSets, find_matches_in_group, shingle_sets
from dipstick.operators.joins import lookup

# Each set counts as at least this many tokens, which also limits the number of sets per group.
_LEAST_WEIGHT = 512

# Key of a matrix column. Connectivity among a family's ``settled`` members is already known.
_COLUMN = ["family", "settled"]

_SETS = "array<struct<node: long, label: long, size: long, tokens: array<long>>>"
_GROUPS = f"family long, part long, parts long, settled boolean, token_union array<long>, members {_SETS}"


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    group_tokens: int = 1 << 17,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ID in its connected component).

    Text is split on ASCII whitespace and A-Z is lowercased. Two rows are linked if their shingle sets have
    a Jaccard similarity of at least ``percent``. A text shorter than ``shingle_words`` forms one shingle, and
    a row with no words has no links. ``component_id`` is null if all IDs in the component are null.
    ``group_tokens`` affects only the execution plan.
    """
    labeled = _assign_components(docs, shingle_words, percent, group_tokens)
    return labeled.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    group_tokens: int = 1 << 17,
) -> DataFrame:
    """Keep the row with the smallest ID in each of the ``similarity_components``, preserving all columns.

    Rows with the same ID and text are deduplicated to one row, even if the text has no words.
    """
    labeled = _assign_components(docs, shingle_words, percent, group_tokens)
    duplicate_keys = store(
        labeled.where(F.col("leader") != _rank()).select(*DOCUMENT_KEY).distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(F.lit(0))
    )
    unique_docs = (
        wrap_row_in_struct(docs, *document_key())
        .withColumn("turn", row_number)
        .where(F.col("turn") == 1)
    )
    return unique_docs.join(duplicate_keys, DOCUMENT_KEY, "left_anti").select("row.*")


def link_counts(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    group_tokens: int = 1 << 17,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other distinct shingle sets it matches.

    Unlike connected components, counting requires every link, so the cost is quadratic within a cluster
    of near-duplicates. The work is spread evenly across blocks, and each block emits only partial counts.
    """
    sketches, sets, groups = _build_similarity_index(
        docs, shingle_words, percent, group_tokens
    )
    block_pairs = _join_candidate_blocks(
        _openings(groups, percent, skip_settled=False), groups, group_tokens
    )
    counts = map_batches(
        block_pairs, partial(_count_links, percent=percent), "node long, n_links long"
    )
    by_set = (
        counts.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(sets.select("node", "digest"), "node")
    )
    return lookup(sketches, by_set, ["digest"], "left").select(
        "doc_id", F.zeroifnull("n_links").alias("n_links")
    )


def _rank() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("nameless"), *DOCUMENT_KEY, "doc_id")


def _build_similarity_index(
    docs: DataFrame, shingle_words: int, percent: int, group_tokens: int
) -> tuple[DataFrame, ...]:
    """Return three materialized tables: per-row sketches with set digests, distinct sets, and groups."""
    if shingle_words < 1 or group_tokens < 1 or not 1 <= percent <= 100:
        raise ValueError(
            "shingle_words and group_tokens must be positive, and percent from 1 to 100."
        )
    corpus = select_keyed_texts(docs)
    schema = "place long, variant long, doc_id long, digest binary, size long, lowest array<long>"
    sketches = store(
        map_batches(
            corpus,
            partial(_compute_sketches, shingle_words=shingle_words, percent=percent),
            schema,
        )
    )
    canonical_row = F.min(F.struct(_rank().alias("leader"), "size", "lowest")).alias(
        "first"
    )
    deduplicated = (
        sketches.where(F.col("size") > 0).groupBy("digest").agg(canonical_row)
    )
    sets = store(
        deduplicated.select(
            "digest", "first.*", F.monotonically_increasing_id().alias("node")
        )
    )

    profiles = _build_token_profiles(
        _prefilter_candidates(sets, percent), corpus, shingle_words, percent
    )
    return sketches, sets, store(_build_pivot_groups(profiles, percent, group_tokens))


def _assign_components(
    docs: DataFrame, shingle_words: int, percent: int, group_tokens: int
) -> DataFrame:
    """Return each row's key, ID and set ``size``, with its component's canonical row as ``leader``."""
    sketches, sets, groups = _build_similarity_index(
        docs, shingle_words, percent, group_tokens
    )
    block_pairs = _join_candidate_blocks(
        _openings(groups, percent), groups, group_tokens
    )
    edges = map_batches(
        block_pairs,
        partial(_find_spanning_edges, percent=percent),
        "left long, right long",
    )
    labels = merge_labels(
        groups.select(F.inline("members")).select("node", "label"), edges
    )
    labeled_nodes = store(labels.join(sets.select("node", "leader"), "node"))

    component_leaders = labeled_nodes.groupBy("label").agg(
        F.min("leader").alias("linked")
    )
    node_leaders = lookup(labeled_nodes, component_leaders, ["label"]).select(
        "node", "linked"
    )
    by_set = sets.join(node_leaders, "node", "left").select(
        "digest", F.coalesce("linked", "leader").alias("leader")
    )
    return lookup(sketches.drop("lowest"), by_set, ["digest"], "left").withColumn(
        "leader", F.coalesce("leader", _rank())
    )


def _to_token_list_array(sets: list[np.ndarray]) -> pa.Array:
    return list_array(
        np.concatenate(sets), lengths_to_offsets([len(tokens) for tokens in sets])
    )


def _compute_sketches(
    batches: Batches, shingle_words: int, percent: int
) -> ColumnBatches:
    """Compute each set's digest, size and sketch (its tokens at the low end of the hash range).

    The sampled fraction of the range slightly exceeds the fraction of unshared tokens a matching set can have.
    """
    hash_cutoff = min(2**63 - 1, -(2**63) + 2**64 * (100 - percent) // 64)
    for batch in slice_text_batches(batches):
        sets = shingle_sets(batch["text"], shingle_words)
        sketches = _to_token_list_array(
            [tokens[: np.searchsorted(tokens, hash_cutoff)] for tokens in sets]
        )
        digests = [xxh3_128_digest(tokens) for tokens in sets]
        yield batch["place"], batch["variant"], batch["doc_id"], digests, [
            len(tokens) for tokens in sets
        ], sketches


def _prefilter_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Prune sets whose sketch has too many unshared tokens to match. This causes no false negatives."""
    by_token = sets.select("node", F.explode("lowest").alias("token")).groupBy("token")
    unshared = by_token.agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    ).where(F.col("holders") == 1)
    sets_with_counts = sets.join(
        unshared.groupBy("node").agg(F.count("*").alias("private")), "node", "left"
    )
    is_candidate = 100 * (F.col("size") - F.zeroifnull("private")) >= percent * F.col(
        "size"
    )
    return store(
        sets_with_counts.where(is_candidate).select(
            "node", "leader.place", "leader.variant"
        )
    )


def _build_token_profiles(
    candidates: DataFrame, corpus: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the sets that can still match, with their ``family`` and shared ``tokens`` sorted rarest first."""

    def compute_shingles(batches: Batches) -> ColumnBatches:
        for batch in slice_text_batches(batches):
            yield batch["node"], _to_token_list_array(
                shingle_sets(batch["text"], shingle_words)
            )

    texts = (
        corpus.drop("doc_id")
        .dropDuplicates(DOCUMENT_KEY)
        .join(candidates, DOCUMENT_KEY)
        .select("node", "text")
    )
    sets = store(map_batches(texts, compute_shingles, "node long, tokens array<long>"))
    postings = sets.select(
        "node", F.size("tokens").cast("long").alias("size"), "tokens"
    )
    postings = postings.select("node", "size", F.explode("tokens").alias("token"))
    frequencies = (
        postings.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    shared_tokens = F.sort_array(F.collect_list(F.struct("holders", "token"))).alias(
        "shared"
    )
    profiles = (
        lookup(postings, frequencies, ["token"])
        .groupBy("node", "size")
        .agg(shared_tokens)
    )
    median_frequency = F.get("shared", (F.size("shared") / 2).cast("int"))["holders"]
    common_tokens = F.filter(
        "shared", lambda entry: 2 * entry["holders"] >= median_frequency
    )
    return store(
        profiles.where(
            100 * F.size("shared").cast("long") >= percent * F.col("size")
        ).select(
            "node",
            "size",
            F.col("shared.token").alias("tokens"),
            F.array_min(common_tokens["token"]).alias("family"),
        )
    )


def _shares(group_tokens: int) -> Column:
    """Return the number of buckets needed to split the aggregated sets into about ``group_tokens`` tokens each."""
    total_weight = F.sum(F.greatest(F.size("tokens"), F.lit(_LEAST_WEIGHT)))
    return F.least(F.ceil(total_weight / group_tokens), F.count("*"))


def _index_sequence(count_column: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_column) - 1)


def _build_pivot_groups(
    profiles: DataFrame, percent: int, group_tokens: int
) -> DataFrame:
    """Hash-partition each family, replicating its pivot (the member with the fewest unshared tokens) to every part."""
    pivot = F.min(F.struct(F.col("size") - F.size("tokens"), "node"))["node"]
    families = profiles.groupBy("family").agg(
        _shares(group_tokens).alias("parts"), pivot.alias("pivot")
    )
    hash_part = F.array(F.pmod(F.xxhash64("node"), F.col("parts")))
    parts = (
        lookup(profiles, families, ["family"])
        .withColumn(
            "part",
            F.explode(
                F.when(
                    F.col("node") == F.col("pivot"), _index_sequence("parts")
                ).otherwise(hash_part)
            ),
        )
        .groupBy("family", "part", "parts", "pivot")
        .agg(F.collect_list(F.struct("node", "size", "tokens")).alias("members"))
    )
    return map_batches(parts, partial(_cluster_within_groups, percent=percent), _GROUPS)


def _cluster_within_groups(batches: Batches, percent: int) -> ColumnBatches:
    """Label each part's members by connected component, then split them into groups by the ``settled`` flag."""
    for batch in batches:
        groups = []
        for row_index, (_, part, num_parts, pivot, member_list) in enumerate(
            zip(*batch.columns)
        ):
            members = member_list.values.sort(by="node")
            nodes = members.field("node").to_numpy()
            sets = TokenSets.of(members)
            roots = local_components(
                len(nodes),
                *find_matches_in_group(sets, sets, distinct(sets.tokens), percent),
            )
            is_pivot = nodes == pivot.as_py()
            in_pivot_component = roots == roots[is_pivot]
            labels = np.where(in_pivot_component, pivot.as_py(), nodes[roots])
            fields = {
                "node": nodes,
                "label": labels,
                "size": sets.sizes,
                "tokens": members.field("tokens"),
            }
            labeled_members = pa.StructArray.from_arrays(
                list(fields.values()), list(fields)
            )
            is_settled = in_pivot_component | (num_parts.as_py() == 1)
            should_emit = ~is_pivot | (part.as_py() == 0)
            for settled in set(is_settled[should_emit].tolist()):
                group = labeled_members.filter(should_emit & (is_settled == settled))
                groups.append(
                    (
                        row_index,
                        settled,
                        distinct(group.field("tokens").flatten().to_numpy()),
                        group,
                    )
                )
        if groups:
            row_indices, flags, unions, member_arrays = map(list, zip(*groups))
            nested = list_array(
                pa.concat_arrays(member_arrays),
                lengths_to_offsets([len(group) for group in member_arrays]),
            )
            yield *(
                column.take(row_indices) for column in batch.columns[:3]
            ), flags, _to_token_list_array(unions), nested


def _size_band(size: Column) -> Column:
    return F.length(F.bin(size))


def _openings(groups: DataFrame, percent: int, skip_settled: bool = True) -> DataFrame:
    """Find the candidate matrix columns where each ``node`` may match a set of equal or greater size.

    Prefix filtering probes only a set's rarest tokens and assumes the rest are present. Frequent tokens,
    which have long posting lists, are therefore read only for sets made up mostly of such tokens.
    """
    bands = F.array_distinct(F.transform("members.size", _size_band))
    banded_groups = groups.select(
        *_COLUMN, "token_union", F.explode(bands).alias("band")
    )
    inverted_index = banded_groups.select(
        *_COLUMN, "band", F.explode("token_union").alias("token")
    ).distinct()

    min_overlap = F.expr(f"(2 * {percent} * size + {99 + percent}) div {100 + percent}")
    members = groups.select(*_COLUMN, F.inline("members"))
    queries = members.withColumn("spare", F.size("tokens") - min_overlap).where(
        F.col("spare") >= 0
    )
    prefix_tokens = F.slice("tokens", 1, ((F.col("spare") + 1) * 1.5).cast("int"))
    candidate_bands = F.sequence(
        _size_band(F.col("size")), _size_band(F.expr(f"100 * size div {percent}"))
    )
    probes = queries.select(
        "node",
        F.when(F.col("settled") & F.lit(skip_settled), F.col("family")).alias(
            "settled_in"
        ),
        (F.size(prefix_tokens) - F.col("spare")).alias("hits_needed"),
        prefix_tokens.alias("probes"),
        F.explode(candidate_bands).alias("band"),
    )
    return (
        probes.withColumn("token", F.explode("probes"))
        .join(inverted_index, ["token", "band"])
        .where(~(F.col("settled") & F.col("settled_in").eqNullSafe(F.col("family"))))
        .groupBy("node", *_COLUMN, "band", "hits_needed")
        .count()
        .where(F.col("count") >= F.col("hits_needed"))
        .select("node", *_COLUMN)
        .distinct()
    )


def _join_candidate_blocks(
    candidates: DataFrame, groups: DataFrame, group_tokens: int
) -> DataFrame:
    """Join each block of ``queries`` to the ``members`` and ``token_union`` of every group in its matrix column."""
    queries = store(lookup(candidates, groups.select(F.inline("members")), ["node"]))
    part_counts = groups.groupBy(*_COLUMN).agg(F.max("parts").alias("parts"))
    block_counts = store(
        queries.groupBy(*_COLUMN)
        .agg(_shares(group_tokens).alias("blocks"))
        .join(part_counts, _COLUMN)
    )
    query_blocks = (
        lookup(queries, block_counts, _COLUMN)
        .groupBy(
            *_COLUMN,
            "parts",
            F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"),
        )
        .agg(
            F.collect_list(F.struct("node", "label", "size", "tokens")).alias("queries")
        )
        .select(
            *_COLUMN,
            "block",
            "queries",
            F.explode(_index_sequence("parts")).alias("part"),
        )
    )
    replicated = lookup(groups, block_counts.drop("parts"), _COLUMN).withColumn(
        "block", F.explode(_index_sequence("blocks"))
    )
    return query_blocks.join(replicated, [*_COLUMN, "block", "part"]).select(
        "queries", "members", "token_union"
    )


def _find_similar_pairs(
    batches: Batches, percent: int
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """For each block pair with matches, yield aligned query and member batches of ``node``, ``label`` and ``size``."""
    for batch in batches:
        for block_pair in zip(*batch.columns):
            *sides, token_union = (list_scalar.values for list_scalar in block_pair)
            match_indices = find_matches_in_group(
                *map(TokenSets.of, sides), token_union.to_numpy(), percent
            )
            if len(match_indices[0]):
                metadata = (
                    pa.RecordBatch.from_struct_array(side).drop_columns("tokens")
                    for side in sides
                )
                yield tuple(
                    side.take(indices) for side, indices in zip(metadata, match_indices)
                )


def _find_spanning_edges(batches: Batches, percent: int) -> ColumnBatches:
    """Reduce each block pair's matches to a spanning forest over the component labels."""
    for queries, members in _find_similar_pairs(batches, percent):
        labels, inverse = np.unique(
            [queries["label"].to_numpy(), members["label"].to_numpy()],
            return_inverse=True,
        )
        roots = labels[local_components(len(labels), *inverse.reshape(2, -1))]
        yield roots[roots != labels], labels[roots != labels]


def _count_links(batches: Batches, percent: int) -> ColumnBatches:
    """Count links for both endpoints. To avoid double counting, use only pairs where the query is the smaller set."""
    for queries, members in _find_similar_pairs(batches, percent):
        nodes, sizes = (
            np.array([queries[name].to_numpy(), members[name].to_numpy()])
            for name in ("node", "size")
        )
        query_is_smaller = np.where(
            sizes[0] == sizes[1], nodes[0] < nodes[1], sizes[0] < sizes[1]
        )
        yield np.unique(nodes[:, query_is_smaller], return_counts=True)
