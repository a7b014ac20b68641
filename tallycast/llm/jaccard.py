"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis 2012).

1. Documents with identical shingles are deduplicated into one *set*, so exact duplicates add no further cost.
2. A set is pruned once it is known to have too many unshared shingles to reach the threshold.
3. The remaining sets sort their shingles by ascending frequency. Two sets can only match if their *prefixes*,
   the first few shingles in that order, overlap. Sets with the same prefix and size form a *group*.
4. Pairs of groups go through prefix, size and positional filters. Those that pass are expanded to their
   members, whose full sets are compared.

Pairs are never materialized as rows. Similar sets are bucketed into *tiles* of bounded size, and each task
compares two tiles and returns one row per matched member. This spreads a large cluster of near-duplicates
over many tasks, although counting its links (matching pairs) exactly is quadratic in its distinct texts.
Shingles are compared by 64-bit hash, and sets by 128-bit fingerprint.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.arrays import (
    sizes_to_offsets,
    flag_run_starts,
    from_lists,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    mix64,
    to_lists,
)
from tallycast.llm.components import connected_components
from tallycast.llm.frames import (
    ROW_KEY,
    join_skewed,
    row_key,
    checkpoint_and_clean_shuffle,
)
from tallycast.llm.texts import TextBatch, make_text_udf
from tallycast.plans.execution import repartition_for_compute
from tallycast.plans.joins import join_lookup

TILE_SETS = 512
# A set with more shingles than this counts as multiple sets towards its tile's capacity.
SHINGLES_PER_SET = 1_024
TILES_PER_BLOCK = 64
WORDS_PER_STEP = 1 << 20

_SET_KEY = ["set_sum", "set_mix"]


def _shingle_sets(batch: TextBatch, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with row offsets."""
    words = TextBatch(pc.ascii_lower(batch.texts)).words
    counts = np.maximum(words.counts - n_words + 1, np.minimum(words.counts, 1))
    shingles = words.window_hashes(n_words)[concat_ranges(words.bounds[:-1], counts)]
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = flag_run_starts(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], sizes_to_offsets(row_sums(is_first, offsets))


def _list_shingles(batch: TextBatch, n_words: int) -> pa.Array:
    shingles, offsets = _shingle_sets(batch, n_words)
    return to_lists(shingles.view(np.int64), offsets)


def _summarise_shingle_sets(
    batch: TextBatch, n_words: int, probe_share: float
) -> pa.Array:
    """Compute each set's size, key and `probes` (its shingles in the lowest `probe_share` of the hash range)."""
    shingles, offsets = _shingle_sets(batch, n_words)
    probe_indices = np.flatnonzero(shingles <= min(int(probe_share * 2**64), 2**64 - 1))
    fields = {
        "size": np.diff(offsets),
        "set_sum": row_sums(shingles, offsets).view(np.int64),
        "set_mix": row_sums(mix64(shingles), offsets).view(np.int64),
        "probes": to_lists(
            shingles[probe_indices].view(np.int64),
            np.searchsorted(probe_indices, offsets),
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum overlap that a set of `size` shingles needs to reach the threshold."""
    return F.expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )


def _deduplicate_sets(summaries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each distinct non-empty set with its `node` id, `copies` count, `first` row and `may_link` flag.

    Probes are sampled by hash value, so a probe listed by only one set cannot occur in any other set.
    """
    unshared_counts = (
        summaries.select(*_SET_KEY, F.explode("probes").alias("shingle"))
        .groupBy("shingle")
        .agg(
            *[F.min(name).alias(name) for name in _SET_KEY],
            F.max("set_sum").alias("other"),
        )
        .filter("set_sum = other")
        .groupBy(*_SET_KEY)
        .agg(F.count("*").alias("n_own"))
    )
    first_row = F.min(
        F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", *ROW_KEY)
    ).alias("first")
    sets = summaries.filter("size > 0").groupBy(*_SET_KEY)
    sets = sets.agg(
        F.max("size").alias("size"), F.count("*").alias("copies"), first_row
    )
    may_link = F.col("size") - F.zeroifnull("n_own") >= _min_overlap(threshold)
    sets_with_counts = sets.join(unshared_counts, _SET_KEY, "left")
    return checkpoint_and_clean_shuffle(
        sets_with_counts.withColumns(
            {"may_link": may_link, "node": F.monotonically_increasing_id()}
        )
    )


def _order_shingles_by_frequency(
    docs: DataFrame, sets: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Return the candidate sets with their `shared` shingles in ascending frequency order and their `group`.

    Unshared shingles would sort first and match nothing, so they only shorten the prefix.
    """
    representatives = sets.filter("may_link").select(
        "node", "size", "copies", "first.id_hash", "first.text_hash"
    )
    texts = (
        docs.select(*row_key(), "text")
        .join(representatives, ROW_KEY)
        .dropDuplicates(["node"])
    )
    shingles_udf = make_text_udf(
        partial(_list_shingles, n_words=n_words), "array<long>"
    )
    shingle_lists = checkpoint_and_clean_shuffle(
        texts.select("node", "size", "copies", shingles_udf("text").alias("shingles"))
    )
    postings = shingle_lists.select(
        "node", "size", "copies", F.explode("shingles").alias("shingle")
    )
    frequencies = checkpoint_and_clean_shuffle(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    ordered_sets = (
        join_skewed(postings, frequencies, ["shingle"], "n_sets")
        .groupBy("node", "size", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_sets", "shingle")))[
                "shingle"
            ].alias("shared")
        )
        .filter(F.size("shared") >= _min_overlap(threshold))
        .withColumn(
            "prefix",
            F.slice(
                "shared",
                1,
                (F.size("shared") - _min_overlap(threshold) + 1).cast("int"),
            ),
        )
    )
    return checkpoint_and_clean_shuffle(
        ordered_sets.withColumn("group", F.xxhash64("prefix", "size"))
    )


def _assign_tiles(members: DataFrame, tile_sets: int) -> DataFrame:
    """Bucket sets into tiles by their minimum shingle hash, which near-duplicates usually share.

    The assignment does not affect which links are found.
    """
    members = members.withColumn("family", F.array_min("shared"))
    weighted_size = F.sum(F.ceil(F.size("shared") / SHINGLES_PER_SET))
    family_sizes = checkpoint_and_clean_shuffle(
        members.groupBy("family").agg(weighted_size.alias("room"))
    )
    tile = F.xxhash64(
        "family", F.pmod(F.xxhash64("node"), F.ceil(F.col("room") / tile_sets))
    )
    return checkpoint_and_clean_shuffle(
        join_skewed(members, family_sizes, ["family"], "room")
        .withColumn("tile", tile)
        .drop("family", "room")
    )


def _join_in_blocks(postings: DataFrame, tile_postings: DataFrame) -> DataFrame:
    """Join on `shingle`, salting hot shingles: their tiles are split into blocks, with one join key per block pair."""
    n_blocks = F.ceil(F.count("*") / TILES_PER_BLOCK).alias("n_blocks")
    hot_shingles = checkpoint_and_clean_shuffle(
        tile_postings.groupBy("shingle").agg(n_blocks).filter("n_blocks > 1")
    )

    def add_salt(
        df: DataFrame, tile_column: str, block_column: str, other_block_column: str
    ) -> DataFrame:
        block_count = F.coalesce("n_blocks", F.lit(1))
        salt_columns = {
            block_column: F.pmod(tile_column, block_count),
            other_block_column: F.explode(F.sequence(F.lit(0), block_count - 1)),
        }
        return (
            join_lookup(df, hot_shingles, ["shingle"], "left")
            .withColumns(salt_columns)
            .drop("n_blocks")
        )

    salted_tile_postings = add_salt(tile_postings, "other_tile", "other_block", "block")
    return add_salt(postings, "tile", "block", "other_block").join(
        salted_tile_postings, ["shingle", "block", "other_block"]
    )


def _find_candidate_tiles(members: DataFrame, threshold: Fraction) -> DataFrame:
    """For each tile and group, find every `other_tile` with a prefix overlap that passes the positional filter."""
    groups = members.select(
        "tile", "group", "size", "prefix", F.size("shared").alias("n_shared")
    ).distinct()
    overlap_factor = threshold.numerator + threshold.denominator
    postings = groups.select(
        "*", F.posexplode("prefix").alias("position", "shingle")
    ).withColumn(
        "max_partner",
        F.expr(
            f"bigint(n_shared - position) * {overlap_factor} DIV {threshold.numerator} - size"
        ),
    )
    tile_postings = postings.groupBy("shingle", F.col("tile").alias("other_tile")).agg(
        F.min("size").alias("other_size"),
        F.max("max_partner").alias("other_max_partner"),
    )
    candidates = _join_in_blocks(postings, tile_postings).filter(
        "other_size <= max_partner AND size <= other_max_partner"
    )
    return candidates.select("tile", "group", "other_tile").distinct()


def _intersection_sizes(
    lists: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each given pair of lists using bitsets."""
    values, offsets = from_lists(lists)
    distinct_values, bit_indices = np.unique(values, return_inverse=True)
    bitsets = np.zeros((len(lists), len(distinct_values) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (offsets_to_row_indices(offsets), bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    overlaps = np.empty(len(left), np.int64)
    chunk_size = max(1, WORDS_PER_STEP // bitsets.shape[1])
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        overlaps[chunk] = np.bitwise_count(
            bitsets[left[chunk]] & bitsets[right[chunk]]
        ).sum(axis=1)
    return overlaps


def _meets_threshold(
    overlaps: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlaps * threshold.denominator >= (size_sums - overlaps) * threshold.numerator
    )


def _candidate_pairs(
    members: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Filter group pairs and expand those that pass into member pairs, with one member from each tile."""
    _, representatives, group_indices = np.unique(
        members["group"].to_numpy(), return_index=True, return_inverse=True
    )
    sizes = members["size"].to_numpy()[representatives]
    n_shared = (
        pc.list_value_length(members["shared"])
        .to_numpy()
        .astype(np.int64)[representatives]
    )
    group_mask = _meets_threshold(
        np.minimum.outer(n_shared, n_shared), np.add.outer(sizes, sizes), threshold
    )
    left, right = np.nonzero(group_mask)
    group_mask[left, right] = (
        _intersection_sizes(members["prefix"].take(representatives), left, right) > 0
    )

    tiles = members["tile"].to_numpy()
    low_indices, high_indices = (
        np.flatnonzero(tiles == members[side][0].as_py())
        for side in ("low_tile", "high_tile")
    )
    member_mask = group_mask[
        np.ix_(group_indices[low_indices], group_indices[high_indices])
    ]
    left, right = np.nonzero(
        np.triu(member_mask, 1)
        if members["low_tile"][0] == members["high_tile"][0]
        else member_mask
    )
    return low_indices[left], high_indices[right]


def _link_tiles(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Verify a tile pair's candidates and return each linked node's local `n_links` and smallest reachable node."""
    members = members.sort_by("node")
    nodes, sizes, copies = (
        members[name].to_numpy() for name in ("node", "size", "copies")
    )
    left, right = _candidate_pairs(members, threshold)
    is_match = _meets_threshold(
        _intersection_sizes(members["shared"], left, right),
        sizes[left] + sizes[right],
        threshold,
    )
    src = np.append(left[is_match], right[is_match])
    dst = np.append(right[is_match], left[is_match])
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, src, copies[dst])
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _find_links(members: DataFrame, threshold: Fraction) -> DataFrame:
    candidates = members.join(
        _find_candidate_tiles(members, threshold), ["tile", "group"]
    )
    tile_pair = {
        "low_tile": F.least("tile", "other_tile"),
        "high_tile": F.greatest("tile", "other_tile"),
    }
    by_tile_pair = repartition_for_compute(
        candidates.withColumns(tile_pair), *tile_pair
    ).groupBy(*tile_pair)
    return checkpoint_and_clean_shuffle(
        by_tile_pair.applyInArrow(
            lambda table: _link_tiles(table, threshold),
            "node long, root long, n_links long",
        )
    )


def _cluster_documents(
    docs: DataFrame, n_words: int, threshold: float, tile_sets: int
) -> DataFrame:
    """Return each row's `ROW_KEY`, `doc_id`, set `size`, `n_links` and its component's `first` row.

    `first` is null for rows with no words.
    """
    if not 0 < threshold <= 1 or n_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs at least one word."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    summary_udf = make_text_udf(
        partial(
            _summarise_shingle_sets, n_words=n_words, probe_share=1.5 * (1 - threshold)
        ),
        "struct<size: long, set_sum: long, set_mix: long, probes: array<long>>",
    )
    summaries = docs.select("doc_id", *row_key(), summary_udf("text").alias("summary"))
    summaries = checkpoint_and_clean_shuffle(
        summaries.select("doc_id", *ROW_KEY, "summary.*")
    )
    sets = _deduplicate_sets(summaries, exact_threshold)
    links = _find_links(
        _assign_tiles(
            _order_shingles_by_frequency(docs, sets, n_words, exact_threshold),
            tile_sets,
        ),
        exact_threshold,
    )

    components = connected_components(
        links.select(F.col("node").alias("left"), F.col("root").alias("right"))
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = checkpoint_and_clean_shuffle(
        components.join(degrees, "node").join(sets.select("node", "first"), "node")
    )
    representatives = checkpoint_and_clean_shuffle(
        linked_nodes.groupBy("component").agg(F.min("first").alias("leader"))
    )
    assignments = sets.join(
        join_lookup(linked_nodes.drop("first"), representatives, ["component"]),
        "node",
        "left",
    ).select(
        *_SET_KEY,
        "copies",
        F.coalesce("leader", "first").alias("first"),
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
    )
    doc_summaries = summaries.drop("probes")
    non_empty_docs = join_skewed(
        doc_summaries.filter("size > 0"),
        checkpoint_and_clean_shuffle(assignments),
        _SET_KEY,
        "copies",
    )
    return non_empty_docs.unionByName(
        doc_summaries.filter("size = 0").withColumn("n_links", F.lit(0)),
        allowMissingColumns=True,
    )


def near_duplicates(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `n_links` (the number of other rows it matches).

    Shingles are `n_words` consecutive words, ASCII-lowercased; a shorter text is a single shingle. Two rows
    are linked if the Jaccard similarity of their shingle sets is at least `threshold`, which includes duplicate
    rows. `component_id` is the smallest id in the row's connected component, including its own, and is null
    only if all of those ids are null. A text that is null or has no words has no shingles and no links.
    """
    return _cluster_documents(docs, n_words, threshold, tile_sets).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each `near_duplicates` component, unchanged.

    Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    is_first = (F.col("first.id_hash") == F.col("id_hash")) & (
        F.col("first.text_hash") == F.col("text_hash")
    )
    duplicate_keys = checkpoint_and_clean_shuffle(
        _cluster_documents(docs, n_words, threshold, TILE_SETS)
        .filter(~is_first)
        .select(*ROW_KEY)
        .distinct()
    )
    distinct_docs = docs.select(*row_key(), F.struct("*").alias("row")).dropDuplicates(
        ROW_KEY
    )
    return distinct_docs.join(duplicate_keys, ROW_KEY, "left_anti").select("row.*")
