"""An exact self-join of documents on the Jaccard similarity of their word shingles.

A set that matches another shares at least T = ceil(threshold * size) shingles with it. The join
uses this bound in four stages, none of which introduces false negatives:

1. Count shingle frequencies in one slice of the hash range across all documents. Prune documents
   with so many unique shingles in the slice that fewer than T remain. This removes most of a corpus.
2. Deduplicate the remaining sets and drop shingles that occur in only one set.
3. Apply prefix filtering: matching sets share one of their rarest shingles. Use these prefixes to
   group the sets into blocks of bounded size and to generate candidate block pairs.
4. Run DivideSkip on each block pair to find sets with the required overlap. Tasks return link
   counts and a spanning forest, never the pairs, and the forests yield the connected components.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from civicmart.llm.arrays import to_list_array, sizes_to_offsets, offsets_to_segment_ids
from civicmart.llm.components import connected_components
from civicmart.llm.divide_skip import InvertedIndex
from civicmart.llm.execution import (
    map_batches,
    checkpoint_and_cleanup,
    temp_column_name,
    sanitise_text,
    with_kernel_columns,
)
from civicmart.llm.shingles import shingle_sets
from civicmart.operators.frames import union_all
from civicmart.operators.joins import join_lookup

# Size of the hash slice, as a multiple of the largest fraction of unique shingles a match allows.
_SLICE_FACTOR = Fraction(3, 2)
# Fixed cost per set on top of its shingles, which also bounds the number of sets in a block.
_SET_OVERHEAD = 256


def similarity_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 17,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if their similarity is at least ``threshold``, compared using integer
    arithmetic. ``component_id`` is the smallest id in the document's connected component,
    including its own.

    Words are split on ASCII whitespace, and a text with fewer than ``shingle_words`` words is a
    single shingle. Null texts and texts without words have no links. Every row is treated as a
    document, so duplicate rows link to each other. Rows with a null id are linked too, but null is
    the component id only if the component has no other id. Texts are never truncated; one longer
    than ``block_shingles`` produces a larger block.

    Exact duplicates are collapsed up front. Counting links among n distinct near-duplicates takes
    O(n^2) time, distributed across blocks; ``drop_near_duplicates`` skips counting and avoids this.
    """
    key = _row_key(id_column, text_column)
    keyed = docs.select(key, sanitise_text(text_column)).toDF("key", "text")
    members = _compute_group_members(
        keyed, shingle_words, threshold, block_shingles, count_links=True
    )
    return members.select(
        F.col("key.id").alias("doc_id"),
        "n_shingles",
        F.col("leader.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 17,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group defined by ``similarity_groups``.

    Rows with the same id and text are deduplicated even if the text has no words. All columns are
    preserved.
    """
    key = _row_key(id_column, text_column)
    keyed = docs.select(key, sanitise_text(text_column)).toDF("key", "text")
    members = _compute_group_members(
        keyed, shingle_words, threshold, block_shingles, count_links=False
    )
    return _select_rows_by_key(
        docs, key, members.filter(F.col("key") == F.col("leader")).select("key")
    )


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a key that sorts by id, nulls last, and disambiguates duplicate ids by text hash."""
    doc_id = F.col(id_column)
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("id"), F.xxhash64(text_column)
    )


def _select_rows_by_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one document per key in ``selected_keys``, joined to that DataFrame's other columns."""
    key_column = temp_column_name()
    deduplicated = docs.withColumn(key_column, key).dropDuplicates([key_column])
    keys = selected_keys.dropDuplicates(["key"]).withColumnRenamed("key", key_column)
    return deduplicated.join(keys, key_column).drop(key_column)


def _compute_group_members(
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    block_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, group representative (``leader``) and ``n_links``.

    ``n_links`` is only accurate when ``count_links`` is true.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    sketches = checkpoint_and_cleanup(
        _build_sketches(texts, shingle_words, min_similarity)
    )
    sets = checkpoint_and_cleanup(
        _distinct_sets(
            texts,
            checkpoint_and_cleanup(_filter_candidates(sketches, min_similarity)),
            shingle_words,
        )
    )
    anchored = checkpoint_and_cleanup(_with_anchors(sets, min_similarity))
    precluster_matches = []
    if not count_links:
        anchored, *precluster_matches = _precluster_skewed_buckets(
            anchored, min_similarity, block_shingles
        )
    assignments = checkpoint_and_cleanup(_assign_blocks(anchored, block_shingles))
    matches = _search(assignments, _candidate_block_pairs(assignments), min_similarity)

    roots = _find_component_roots(union_all([matches, *precluster_matches]))
    link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked = (
        sets.drop("shingles")
        .join(roots, "set_id", "left")
        .join(link_counts, "set_id", "left")
    )
    linked = checkpoint_and_cleanup(
        linked.withColumn("root", F.coalesce("root", "set_id"))
    )
    representatives = linked.groupBy("root").agg(F.min("first").alias("leader"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    groups = join_lookup(linked, representatives, ["root"]).select(
        "digest", "leader", n_links.alias("n_links")
    )
    return join_lookup(
        sketches.select("key", "n_shingles", "digest"), groups, ["digest"]
    ).withColumns(
        {
            "leader": F.coalesce("leader", "key"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def _min_overlap(least: Fraction) -> Column:
    """Return the minimum number of shingles a set must share to reach similarity ``least``."""
    numerator, denominator = least.as_integer_ratio()
    return F.expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}")


def _build_sketches(texts: DataFrame, shingle_words: int, least: Fraction) -> DataFrame:
    """Summarise each row's shingle set as its size, digest and shingles in the hash ``slice``."""
    slice_end = min(int(_SLICE_FACTOR * (1 - least) * 2**64), 2**64 - 1) - 2**63

    def kernel(texts: pa.Array) -> tuple:
        shingles, offsets = shingle_sets(texts, shingle_words)
        digests = list(map(xxh3_128_digest, np.split(shingles, offsets[1:-1])))
        in_slice = shingles < slice_end
        return (
            np.diff(offsets),
            digests,
            to_list_array(shingles[in_slice], sizes_to_offsets(in_slice)[offsets]),
        )

    schema = "n_shingles long, digest binary, slice array<long>"
    sketches = with_kernel_columns(texts, F.col("text"), schema, kernel).drop("text")
    return sketches.withColumn("row", F.monotonically_increasing_id())


def _filter_candidates(sketches: DataFrame, least: Fraction) -> DataFrame:
    """Return the sets that pass the slice filter, with their ``first`` key and ``copies`` count."""
    postings = sketches.select("row", F.explode("slice").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        F.min("row").alias("row"), F.count("*").alias("n")
    )
    unique_counts = (
        frequencies.filter(F.col("n") == 1)
        .groupBy("row")
        .agg(F.count("*").alias("alone"))
    )
    max_overlap = F.col("n_shingles") - F.coalesce("alone", F.lit(0))
    can_link = (max_overlap >= _min_overlap(least)) & (max_overlap > 0)
    candidates = sketches.join(unique_counts, "row", "left").filter(can_link)
    return candidates.groupBy("digest", "n_shingles").agg(
        F.min("key").alias("first"), F.count("*").alias("copies")
    )


def _distinct_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    def kernel(texts: pa.Array) -> list[pa.Array]:
        return [to_list_array(*shingle_sets(texts, shingle_words))]

    candidate_keys = candidates.withColumn("key", F.col("first"))
    candidate_texts = _select_rows_by_key(texts, F.col("key"), candidate_keys)
    sets = with_kernel_columns(
        candidate_texts, F.col("text"), "shingles array<long>", kernel
    ).drop("key", "text")
    return sets.withColumn("set_id", F.monotonically_increasing_id())


def _with_anchors(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return each ``set`` that can still match, with its prefix (``rare``) and ``anchor``.

    The prefix is all of a set's shingles except the T - 1 most frequent. The anchor is the smallest
    id of any set that contains one of the prefix shingles.
    """
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("set_id").alias("low")
    )
    shared = join_lookup(
        postings, frequencies.filter(F.col("n") > 1), ["shingle"], "inner"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("n", "shingle", "low"))).alias(
        "shared"
    )
    ordered = (
        shared.groupBy("set_id").agg(rarest_first).join(sets.drop("shingles"), "set_id")
    )
    prefix_length = F.size("shared") - _min_overlap(least) + 1
    prefix = F.slice("shared", 1, prefix_length.cast("int"))
    return ordered.filter(prefix_length > 0).select(
        "set_id",
        F.struct("set_id", "n_shingles", "copies", F.col("shared.shingle")).alias(
            "set"
        ),
        prefix["shingle"].alias("rare"),
        F.array_min(prefix["low"]).alias("anchor"),
        F.lit(False).alias("united"),
    )


def _assign_blocks(anchored: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set a bucket (``pile``) by ``anchor`` and ``united``, and a ``block`` in it."""
    bucket_size = F.sum(F.col("set.n_shingles") + _SET_OVERHEAD)
    n_blocks = F.ceil(bucket_size / block_shingles).alias("n_blocks")
    buckets = anchored.groupBy("anchor", "united").agg(n_blocks)
    bucket = F.struct("anchor", "united", "n_blocks")
    block = F.xxhash64(bucket, F.pmod(F.xxhash64("set_id"), "n_blocks"))
    with_block_counts = join_lookup(anchored, buckets, ["anchor", "united"], "inner")
    return with_block_counts.withColumns({"pile": bucket, "block": block})


def _candidate_block_pairs(dealt: DataFrame) -> DataFrame:
    """Return the pairs of blocks whose buckets share a prefix shingle.

    A preclustered (``united``) bucket is not paired with itself.
    """

    def explode_block_ids(bucket_column: str) -> Column:
        block_indices = F.sequence(F.lit(0), F.col(bucket_column)["n_blocks"] - 1)
        return F.explode(
            F.transform(block_indices, lambda index: F.xxhash64(bucket_column, index))
        )

    postings = dealt.select("pile", F.explode("rare").alias("shingle")).distinct()
    left_bucket = F.col("pile")
    right_bucket = F.col("second")
    bucket_pairs = postings.join(
        postings.withColumnRenamed("pile", "second"), "shingle"
    )
    bucket_pairs = bucket_pairs.filter(
        (left_bucket < right_bucket)
        | ((left_bucket == right_bucket) & ~left_bucket["united"])
    )
    left_blocks = (
        bucket_pairs.select(left_bucket, right_bucket)
        .distinct()
        .withColumn("block", explode_block_ids("pile"))
    )
    block_pairs = left_blocks.hint("rebalance").withColumn(
        "other", explode_block_ids("second")
    )
    is_canonical_pair = (left_bucket < right_bucket) | (
        F.col("block") <= F.col("other")
    )
    return block_pairs.filter(is_canonical_pair).select("block", "other")


def _precluster_skewed_buckets(
    anchored: DataFrame, least: Fraction, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sets with preclustered ones flagged ``united``, and the matches found.

    Each block of a skewed bucket is compared only with the bucket's first block. The largest
    resulting component is flagged and needs no further internal comparisons, so a large cluster of
    near-duplicates takes linear time.
    """
    skewed = checkpoint_and_cleanup(
        _assign_blocks(anchored, block_shingles).filter(F.col("n_blocks") > 1)
    )
    block_pairs = skewed.select(
        F.xxhash64("pile", F.lit(0).cast("long")), "block"
    ).distinct()
    matches = _search(skewed, block_pairs.toDF("block", "other"), least)
    with_roots = skewed.select("set_id", "anchor").join(
        _find_component_roots(matches), "set_id", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "set_id"))
    component_sizes = with_roots.groupBy("anchor", "root").count()
    largest_components = component_sizes.groupBy("anchor").agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )
    preclustered = join_lookup(
        with_roots, largest_components, ["anchor", "root"], "semi"
    )
    flags = preclustered.selectExpr("set_id", "true AS united")
    return (
        checkpoint_and_cleanup(
            anchored.drop("united").join(flags, "set_id", "left").fillna(False)
        ),
        matches,
    )


def _find_component_roots(matches: DataFrame) -> DataFrame:
    return connected_components(matches.select("set_id", "joins")).toDF(
        "set_id", "root"
    )


def _search(dealt: DataFrame, meetings: DataFrame, least: Fraction) -> DataFrame:
    """Compare the block pairs in ``meetings``, using the block assignments in ``dealt``.

    Returns each matched set's link count (``links``) and local root (``joins``) per block pair.
    """
    blocks = dealt.groupBy("block").agg(
        F.sort_array(F.collect_list("set")).alias("sets")
    )
    indexed = join_lookup(meetings, blocks, ["block"], "inner")
    paired = join_lookup(indexed, blocks.toDF("other", "probes"), ["other"], "inner")
    probes = F.when(F.col("block") != F.col("other"), F.col("probes")).alias("probes")

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield np.hstack(
                [
                    _find_similar_pairs(a.values, b.values, least)
                    for a, b in zip(*batch.columns)
                ]
            )

    schema = "set_id long, joins long, links long"
    return checkpoint_and_cleanup(
        map_batches(paired.select("sets", probes), schema, kernel)
    )


def _find_similar_pairs(
    indexed: pa.Array, probes: pa.Array | None, least: Fraction
) -> np.ndarray:
    """Probe one block with the sets of another, or self-join it if ``probes`` is None."""
    sets = indexed if probes is None else pa.concat_arrays([indexed, probes])
    *numeric_fields, shared = sets.flatten()
    ids, sizes, copies = (column.to_numpy() for column in numeric_fields)
    shingles = shared.flatten().to_numpy()
    offsets = sizes_to_offsets(shared.value_lengths().to_numpy())
    set_indices = offsets_to_segment_ids(offsets[: len(indexed) + 1])
    index = InvertedIndex(shingles[: len(set_indices)], set_indices)
    min_size = int(sizes[: len(indexed)].min())
    overlap_ratio = least / (1 + least)

    link_counts = np.zeros(len(sets), np.int64)
    components = np.arange(len(sets))
    for probe in range(1 if probes is None else len(indexed), len(sets)):
        size = int(sizes[probe])
        min_overlap = ceil(max(least * size, overlap_ratio * (size + min_size)))
        matches, overlaps = index.search(
            shingles[offsets[probe] : offsets[probe + 1]], min_overlap, probe
        )
        matches = matches[
            overlaps * overlap_ratio.denominator
            >= overlap_ratio.numerator * (size + sizes[matches])
        ]
        link_counts[matches] += copies[probe]
        link_counts[probe] += copies[matches].sum()
        components[np.isin(components, components[matches], kind="table")] = components[
            probe
        ]

    min_ids = ids.copy()
    np.minimum.at(min_ids, components, ids)
    return np.array([ids, min_ids[components], link_counts])[:, link_counts > 0]
