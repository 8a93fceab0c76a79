"""An exact Jaccard self-join on word shingles, using vertical partitioning (Rong et al., ICDE 2017).

Shingles are sorted globally, rarest first, and range-partitioned into fragments of roughly equal
total frequency. Each document's set is split into one segment per fragment. The overlap of two
documents is counted per fragment, and the partial counts are summed per pair.

Candidate pairs come from prefix and positional filtering on the same order: matching sets share a
shingle in both prefixes, with enough shingles remaining to reach the required overlap (Xiao et al.,
WWW 2008). Identical sets are deduplicated first. To avoid enumerating all pairs of a large group,
each document is first compared with the hub of each prefix shingle, the most representative
document containing it. After that, only pairs in different components are verified, as no other
pair can change a group. Pages that only share a template are never compared, and the join on a
skewed shingle is split into tiles of bounded size.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.shingle_sets import SET_KEY, compute_shingle_set_stats, shingles
from auditlake.llm.tasks import ROW_KEY, row_key, text_as_bytes
from auditlake.operators.graphs import connected_components
from auditlake.workspace import Scratch, bounded_batches

# Global sort key (``place``): six bits of log frequency, then the leading bits of the hash.
_HASH_BITS = 57
_HISTOGRAM_SHIFT = _HASH_BITS - 4
_SHINGLES_PER_TASK = 500_000
_HOLDERS_PER_TILE = 4096


def find_near_duplicate_groups(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5, n_fragments: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_members`` for each row.

    Text is split on ASCII whitespace, with A to Z lowercased. Its shingle set holds the distinct
    n-grams of ``shingle_words`` words, or a single shingle of all words if the text is shorter. Two
    texts match if their Jaccard similarity is at least ``percent`` percent. ``component_id`` is the
    smallest id in the row's connected component, and ``n_members`` is that component's row count.

    Text that is null or has no words has an empty set and matches nothing. Each input row produces
    one output row; repeated rows are duplicates of each other. Null ids are never chosen as the
    component id, so it is null only if all members have null ids. Other columns are ignored, and
    empty input returns no rows. Very long texts are shingled in full by a single task, and the set
    takes eight bytes per word.
    """
    groups = _assign_duplicate_groups(docs, percent, shingle_words, n_fragments).drop(
        "doc_id"
    )
    return (
        docs.select("doc_id", *row_key())
        .join(groups, ROW_KEY)
        .select(
            "doc_id", F.col("size").alias("n_shingles"), "component_id", "n_members"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5, n_fragments: int = 4
) -> DataFrame:
    """Keep the full row with the smallest id in each group from ``find_near_duplicate_groups``."""
    scratch = Scratch(docs.sparkSession, "verdicts")
    groups = _assign_duplicate_groups(docs, percent, shingle_words, n_fragments).filter(
        F.col("n_members") > 1
    )
    is_canonical = F.col("stays")
    is_repeated = F.col("n_rows") > 1
    duplicate_keys = scratch.store(
        groups.filter(~is_canonical | is_repeated).select(*ROW_KEY, "stays")
    )
    repeated_canonical_keys = scratch.store(duplicate_keys.filter(is_canonical))

    keyed_docs = docs.select(F.struct("*").alias("row"), *row_key())
    unique_docs = keyed_docs.join(scratch.for_join(duplicate_keys), ROW_KEY, "anti")
    deduped_docs = keyed_docs.join(
        scratch.for_join(repeated_canonical_keys), ROW_KEY, "semi"
    ).dropDuplicates(ROW_KEY)
    return unique_docs.select("row.*").union(deduped_docs.select("row.*"))


def _assign_duplicate_groups(
    docs: DataFrame, percent: int, shingle_words: int, n_fragments: int
) -> DataFrame:
    """Return shingle set stats, component and canonical-row flag (``stays``) per ``ROW_KEY``."""
    if not 0 < percent <= 100:
        raise ValueError("The percentage must be above 0 and at most 100.")
    spark = docs.sparkSession
    corpus_scratch = Scratch(spark, "jaccard")
    with bounded_batches(spark):
        doc_stats = corpus_scratch.store(
            compute_shingle_set_stats(docs, shingle_words, percent)
        )
    # Intermediate stages process only the few candidate documents, so size them for that subset.
    n_shingles = doc_stats.filter("may_link").agg(F.sum("size")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_shingles // _SHINGLES_PER_TASK
    )
    scratch = Scratch(spark, "jaccard", n_partitions)
    canonical_order = F.struct(F.col("doc_id").isNull().alias("anonymous"), *ROW_KEY)
    distinct_sets = scratch.store(
        doc_stats.filter("may_link")
        .groupBy(*SET_KEY)
        .agg(F.min(canonical_order).alias("senior"), F.sum("n_rows").alias("n_members"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    canonical_keys = scratch.store(
        distinct_sets.select("senior.row_id", "senior.row_tag", "node")
    )
    texts = docs.select(*row_key(), text_as_bytes().alias("text")).join(
        scratch.for_join(canonical_keys), ROW_KEY
    )
    shingle_sets = texts.dropDuplicates(ROW_KEY).select(
        "node", shingles(F.col("text"), shingle_words).alias("set")
    )
    with bounded_batches(spark):
        shingle_sets = scratch.store(shingle_sets)
    components = _find_components(shingle_sets, percent, n_fragments, scratch)

    labelled_sets = scratch.store(distinct_sets.join(components, "node"))
    component_stats = labelled_sets.groupBy("component").agg(
        F.min("senior").alias("senior"), F.sum("n_members").alias("n_members")
    )
    component_stats = scratch.store(component_stats)
    set_components = labelled_sets.select(*SET_KEY, "component").join(
        component_stats, "component"
    )
    base_columns = [*ROW_KEY, "doc_id", "size", "n_rows"]
    candidate_docs = doc_stats.filter("may_link").join(set_components, SET_KEY)
    grouped_docs = candidate_docs.select(
        *base_columns,
        "n_members",
        F.when(~F.col("senior.anonymous"), F.col("senior.row_id")).alias(
            "component_id"
        ),
        (F.col("senior") == canonical_order).alias("stays"),
    )
    singletons = doc_stats.filter(~F.col("may_link")).select(
        *base_columns, F.lit(1), "doc_id", F.lit(True)
    )
    groups = corpus_scratch.store(grouped_docs.union(singletons))
    corpus_scratch.release(doc_stats)
    scratch.release(distinct_sets, canonical_keys, labelled_sets, component_stats)
    return groups


def _find_components(
    shingle_sets: DataFrame, percent: int, n_fragments: int, scratch: Scratch
) -> DataFrame:
    """Return each ``node``'s connected ``component`` in the similarity graph of the ``set``s."""
    sorted_sets, pivots = _sort_shingles_globally(
        shingle_sets, percent, n_fragments, scratch
    )
    nodes = scratch.store(shingle_sets.select("node"))
    scratch.release(shingle_sets)
    segments = _split_into_segments(sorted_sets, pivots)
    prefixes = scratch.store(_extract_prefixes(sorted_sets, percent))

    hub_pairs = scratch.store(_find_hub_pairs(prefixes, percent, scratch))
    hub_edges = scratch.store(_verify_pairs(hub_pairs, segments, percent))
    initial_components = scratch.store(connected_components(nodes, hub_edges))

    cross_pairs = _find_cross_component_pairs(
        prefixes.join(initial_components, "node"), percent, scratch
    )
    cross_pairs = scratch.store(cross_pairs.join(hub_pairs, ["a", "b"], "anti"))
    cross_edges = (
        _verify_pairs(cross_pairs, segments, percent)
        .join(
            initial_components.select(
                F.col("node").alias("a"), F.col("component").alias("from")
            ),
            "a",
        )
        .join(
            initial_components.select(
                F.col("node").alias("b"), F.col("component").alias("to")
            ),
            "b",
        )
        .select(F.col("from").alias("a"), F.col("to").alias("b"))
    )
    cross_edges = scratch.store(cross_edges)
    component_nodes = initial_components.select(
        F.col("component").alias("node")
    ).distinct()
    merged_components = connected_components(
        component_nodes, cross_edges
    ).withColumnRenamed("node", "first")
    result = scratch.store(
        initial_components.withColumnRenamed("component", "first").join(
            merged_components, "first"
        )
    )
    scratch.release(
        sorted_sets,
        nodes,
        prefixes,
        hub_pairs,
        hub_edges,
        initial_components,
        cross_pairs,
        cross_edges,
    )
    return result.select("node", "component")


def _sort_shingles_globally(
    shingle_sets: DataFrame, percent: int, n_fragments: int, scratch: Scratch
) -> tuple[DataFrame, list[int]]:
    """Return each ``node``'s ``size`` and sorted ``shared`` shingles, plus the fragment boundaries.

    Shingles unique to one set would sort first. They cannot contribute to any overlap, so only
    their count is kept, and sets with too many of them to meet the threshold are dropped.
    """
    postings = shingle_sets.select(
        "node", F.size("set").alias("size"), F.explode("set").alias("hash")
    )
    log_frequency = F.least(F.floor(2 * F.log2("count")), F.lit(63))
    sort_key = F.shiftleft(log_frequency, _HASH_BITS) + F.shiftrightunsigned(
        "hash", 64 - _HASH_BITS
    )
    counts = scratch.store(postings.groupBy("hash").count().filter(F.col("count") > 1))
    sorted_sets = scratch.store(
        postings.join(counts, "hash")
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("shared"))
        .filter(
            100 * F.size("shared").cast("long") >= percent * F.col("size").cast("long")
        )
    )
    bins = counts.groupBy(F.shiftright(sort_key, _HISTOGRAM_SHIFT)).sum("count")
    histogram = sorted(bins.collect())
    scratch.release(counts)

    cumulative_counts = list(accumulate(count for _, count in histogram))
    fragment_ids = [
        (total - 1) * n_fragments // cumulative_counts[-1]
        for total in cumulative_counts
    ]
    transitions = zip(histogram[1:], fragment_ids, fragment_ids[1:])
    return sorted_sets, [
        row[0] << _HISTOGRAM_SHIFT
        for row, previous, current in transitions
        if current > previous
    ]


def _split_into_segments(sorted_sets: DataFrame, pivots: list[int]) -> DataFrame:
    """Split each set at the pivots, returning one row per ``node`` and non-empty ``fragment``."""

    def extract_segment(low: int, high: int) -> Column:
        return F.filter("shared", lambda sort_key: sort_key.between(low, high - 1))

    segment_array = F.array(*map(extract_segment, [0, *pivots], [*pivots, 1 << 63]))
    segments = sorted_sets.select(
        "node", "size", F.posexplode(segment_array).alias("fragment", "segment")
    )
    return segments.filter(F.size("segment") > 0)


def _extract_prefixes(sorted_sets: DataFrame, percent: int) -> DataFrame:
    """Return the prefix-filter shingles, with the count remaining from each onwards (``left``)."""
    size = F.col("size").cast("long")
    n_shared = F.size("shared")
    prefix_length = n_shared - F.ceil(size * percent / 100).cast("int") + 1
    prefix = F.posexplode(F.slice("shared", 1, prefix_length)).alias("index", "place")
    # In a group of near duplicates, the original has the fewest rare shingles.
    min_log_frequency = F.shiftright(F.col("shared")[0], _HASH_BITS)
    outlier_score = F.struct(
        ((size - n_shared) / size).alias("own"), (-min_log_frequency).alias("rare")
    )
    return sorted_sets.select(
        "node",
        size.alias("size"),
        n_shared.alias("n"),
        outlier_score.alias("oddness"),
        prefix,
    ).select(
        "place", "node", "size", "oddness", (F.col("n") - F.col("index")).alias("left")
    )


def _find_hub_pairs(prefixes: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pair each node with the hub (most representative node) of each of its prefix shingles."""
    hubs = prefixes.groupBy("place").agg(
        F.min(F.struct("oddness", "node", "size", "left")).alias("hub"),
        F.count("*").alias("n"),
    )
    hubs = scratch.store(hubs.filter(F.col("n") > 1).select("place", "hub.*"))
    return _join_candidate_pairs(
        prefixes, hubs, F.col("x.node") != F.col("y.node"), percent
    ).distinct()


def _find_cross_component_pairs(
    prefixes: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Return candidate pairs that share a prefix shingle but belong to different ``component``s.

    For each shingle, nodes outside its largest component are joined with the rest, which avoids
    generating pairs within that component. In a matching pair, the first common shingle is *early*
    in the smaller set: enough shingles remain to match a set of the same size. Two late postings
    are therefore never joined either, however many there are.
    """
    prefixes = prefixes.withColumn(
        "early", _meets_jaccard_threshold(F.col("left"), 2 * F.col("size"), percent)
    )
    shingle_stats = (
        prefixes.groupBy("place", "component")
        .agg(F.count("*").alias("n"), F.count_if("early").alias("n_early"))
        .groupBy("place")
        .agg(
            F.max(F.struct("n", "component", "n_early")).alias("largest"),
            F.sum("n").alias("n"),
            F.sum("n_early").alias("n_early"),
        )
        .filter("n > largest.n AND n_early > 0")
    )
    postings = scratch.store(prefixes.join(scratch.store(shingle_stats), "place"))
    outside_largest = postings.filter("component != largest.component")
    other_is_largest = F.col("y.component") == F.col("y.largest.component")
    pair_order = other_is_largest | (F.col("x.component") < F.col("y.component"))

    n_total, n_early = F.col("n"), F.col("n_early")
    n_early_outside = n_early - F.col("largest.n_early")
    n_late_outside = n_total - F.col("largest.n") - n_early_outside
    early = _tile_join_inputs(
        outside_largest.filter("early"), n_early_outside, postings, n_total
    )
    late = _tile_join_inputs(
        outside_largest.filter("NOT early"),
        n_late_outside,
        postings.filter("early"),
        n_early,
    )
    return (
        _join_candidate_pairs(*early, pair_order, percent)
        .union(_join_candidate_pairs(*late, pair_order, percent))
        .distinct()
    )


def _tile_join_inputs(
    x: DataFrame, n_x: Column, y: DataFrame, n_y: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt the ``place`` join key to split each shingle's ``n_x`` by ``n_y`` join into tiles."""
    n_salts = {
        "row": F.ceil(n_x / _HOLDERS_PER_TILE),
        "column": F.ceil(n_y / _HOLDERS_PER_TILE),
    }

    def salt_join_key(
        postings: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        salt = F.pmod(
            F.xxhash64("node"), F.greatest(n_salts[hash_axis], F.lit(1))
        ).alias(hash_axis)
        replica_salt = F.explode(F.sequence(F.lit(0), n_salts[replica_axis] - 1)).alias(
            replica_axis
        )
        replicated = postings.filter(n_salts[replica_axis] > 0).select(
            "*", salt, replica_salt
        )
        # Force a sort-merge join: Spark's size estimate ignores replication, so it might broadcast.
        return replicated.withColumn("place", F.struct("place", "row", "column")).hint(
            "merge"
        )

    return salt_join_key(x, "row", "column"), salt_join_key(y, "column", "row")


def _join_candidate_pairs(
    x: DataFrame, y: DataFrame, condition: Column, percent: int
) -> DataFrame:
    """Return pairs ``a < b`` that could match if the joined shingle is their first in common."""
    max_overlap = F.least("x.left", "y.left")
    can_match = _meets_jaccard_threshold(
        max_overlap, F.col("x.size") + F.col("y.size"), percent
    )
    same_shingle = F.col("x.place") == F.col("y.place")
    return (
        x.alias("x")
        .join(y.alias("y"), same_shingle & condition & can_match)
        .select(
            F.least("x.node", "y.node").alias("a"),
            F.greatest("x.node", "y.node").alias("b"),
        )
    )


def _verify_pairs(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Sum each pair's per-fragment overlaps and keep the pairs that meet the Jaccard threshold."""
    partial_overlaps = (
        pairs.join(segments.toDF("a", "size_a", "fragment", "segment_a"), "a")
        .join(segments.toDF("b", "size_b", "fragment", "segment_b"), ["b", "fragment"])
        .select(
            "a",
            "b",
            (F.col("size_a").cast("long") + F.col("size_b")).alias("sizes"),
            F.size(F.array_intersect("segment_a", "segment_b")).alias("overlap"),
        )
    )
    overlaps = partial_overlaps.groupBy("a", "b", "sizes").agg(
        F.sum("overlap").alias("overlap")
    )
    return overlaps.filter(
        _meets_jaccard_threshold(F.col("overlap"), F.col("sizes"), percent)
    ).select("a", "b")


def _meets_jaccard_threshold(overlap: Column, size_sum: Column, percent: int) -> Column:
    overlap = overlap.cast("long")
    return 100 * overlap >= percent * (size_sum - overlap)
