"""Near-duplicate detection using locality-sensitive hashing (LSH) over SetSketch registers.

Documents with identical shingle sets collapse into one node. Nodes that match on a band of
registers share a bucket. Similarity within a bucket is estimated from the sketches, and candidate
pairs are verified against their full shingle sets.

A large cluster of near-duplicates would produce too many pairs, so matching runs in two passes. The
first links each node to its most similar neighbour in each bucket, which connects most of a
cluster. The second resolves every pair in a bucket that still spans two components. An exact prefix
filter prunes nodes that cannot have such an edge and bounds the partner size for the rest. The
remaining pairs are estimated and verified in bounded-size tiles, which emit nodes and spanning
forests but never pairs.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    to_list_array,
    element_row_indices,
    ranges,
    row_sums,
    find_run_bounds,
    slice_by_size,
)
from closebook.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_text_batches,
    rebatch_by_group,
)
from closebook.llm.components import components, spanning_forest_edges
from closebook.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    doc_id_from_key,
    get_document_keys,
    join_to_documents,
    select_keyed_texts,
    unnest_row,
)
from closebook.llm.hashing import mix64
from closebook.llm.prefix_filter import (
    meets_similarity_threshold,
    max_partner_size,
    filter_candidate_sets,
)
from closebook.llm.set_sketch import (
    JointEstimate,
    intersection_sizes,
    build_shingle_sets,
    sketch_sets,
)
from closebook.llm.workspace import Workspace, workspace
from closebook.operators.reshape import union_all
from closebook.sources.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# A pair with similarity 0.8 has a 1.3e-7 probability of matching on no band.
NUM_BANDS = 40
REGISTERS_PER_BAND = 5
NUM_REGISTERS = NUM_BANDS * REGISTERS_PER_BAND

# Prune a pair if its estimate is below the threshold and e^13 times more likely (5.1 sigma).
LOG_RATIO_THRESHOLD = 13.0

NEIGHBOURS = 8
# Approximate number of shingles per tile side, including a fixed overhead for each node.
TILE_SHINGLES = 500_000
SHINGLES_PER_NODE = 400
TILE_KEY_COLUMNS = ["bucket", "row", "column"]
PAIRS_PER_BATCH = 8192
DIGEST_COLUMNS = ["sum", "mixed_sum"]


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, bounds = build_shingle_sets(batch["text"], shingle_words)
        registers = sketch_sets(shingles, bounds, NUM_REGISTERS)
        return get_document_keys(batch) | dict(
            n_shingles=np.diff(bounds),
            sum=row_sums(shingles, bounds),
            mixed_sum=row_sums(mix64(shingles), bounds),
            sketch=to_binary_array(registers, np.arange(len(bounds)) * NUM_REGISTERS),
        )

    schema = f"{DOCUMENT_KEY_SCHEMA}, n_shingles long, sum long, mixed_sum long, sketch binary"
    return map_text_batches(texts, sketch_batch, schema, limit=1 << 19)


def _assign_lsh_buckets(space: Workspace, nodes: DataFrame) -> DataFrame:
    """Return ``band``, ``bucket`` and ``node`` rows for buckets with more than one node."""
    band_bytes = 2 * REGISTERS_PER_BAND
    registers = F.substring("sketch", F.col("band") * band_bytes + 1, band_bytes)
    bands = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(NUM_BANDS - 1)))
    )
    members = bands.select(
        "band", F.xxhash64("band", registers).alias("bucket"), "node"
    )
    shared_buckets = space.table(
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return space.table(members.join(shared_buckets, "bucket", "left_semi"))


def _filter_candidate_pairs(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row pairs that could plausibly meet the threshold, with their sketch estimates."""
    sketches = _unpack_registers(batch)
    sizes = batch["n_shingles"].to_numpy()
    estimator = JointEstimate(
        sketches[left], sketches[right], sizes[left], sizes[right]
    )
    estimate = estimator.most_likely()
    log_ratio = estimator.log_likelihood(estimate) - estimator.log_likelihood(threshold)
    keep = (estimate >= threshold) | (log_ratio < LOG_RATIO_THRESHOLD)
    return left[keep], right[keep], estimate[keep]


def _unpack_registers(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(batch["sketch"])[0].view(np.uint16).reshape(-1, NUM_REGISTERS)


def _row_pairs(
    first: np.ndarray, partners: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row with ``partners`` consecutive indices from ``first``, in bounded batches."""
    for rows in slice_by_size(partners, PAIRS_PER_BATCH):
        yield rows.start + element_row_indices(partners[rows]), ranges(
            first[rows], partners[rows]
        )


def _sorted_neighbourhood_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pair each node with its best candidate among the preceding neighbours in its bucket.

    Each bucket is sorted by the registers after its band, so similar nodes end up adjacent. Range
    partitioning spreads a large bucket across many tasks. Neighbours separated by a partition
    boundary are handled in the second pass.
    """

    def generate_pairs(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            bucket_positions = ranges(
                0, np.diff(find_run_bounds(batch["bucket"].to_numpy()))
            )
            partner_counts = np.minimum(bucket_positions, NEIGHBOURS)
            for pairs in _row_pairs(
                np.arange(batch.num_rows) - partner_counts, partner_counts
            ):
                left, right, estimate = _filter_candidate_pairs(
                    batch, *pairs, threshold
                )
                best = np.lexsort([-estimate, left])[find_run_bounds(left)[:-1]]
                edges = batch["node"].to_numpy()[[left[best], right[best]]]
                yield dict(node=edges.max(axis=0), other=edges.min(axis=0))

    next_band_start = (F.col("band") + 1) * 2 * REGISTERS_PER_BAND + 1
    sort_keys = [
        "bucket",
        F.substring(F.concat("sketch", "sketch"), next_band_start, 128),
        "node",
    ]
    sorted_members = members.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return map_batches(
        sorted_members, generate_pairs, "node long, other long"
    ).distinct()


def _build_tiles(space: Workspace, members: DataFrame, tile: int) -> DataFrame:
    """Split each bucket's remaining comparisons into tiles.

    Nodes outside the bucket's largest component (``stray``) form the probe side, where ``asks`` is
    true. All nodes in the bucket form the build side.
    """
    load = F.sum(F.col("size") + SHINGLES_PER_NODE).alias("load")
    component_loads = members.groupBy("bucket", "root").agg(load)
    buckets = component_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "root"))["root"].alias("main"),
        F.ceil((F.sum("load") - F.max("load")) / tile).alias("rows"),
        F.ceil(F.sum("load") / tile).alias("columns"),
    )
    unresolved = space.table(
        members.join(space.table(buckets.filter("rows > 0")), "bucket")
    )
    unresolved = unresolved.withColumn("stray", F.col("root") != F.col("main"))

    def hash_to_tile(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_col))

    def explode_tiles(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    probe_cols = dict(
        asks=F.lit(True), row=hash_to_tile("rows"), column=explode_tiles("columns")
    )
    build_cols = dict(
        asks=F.lit(False), row=explode_tiles("rows"), column=hash_to_tile("columns")
    )
    sides = [
        unresolved.filter("stray").withColumns(probe_cols),
        unresolved.withColumns(build_cols),
    ]
    return union_all(sides).drop("main", "rows", "columns", "size")


def _partition_by_tile(tiles: DataFrame) -> DataFrame:
    return tiles.repartition(*TILE_KEY_COLUMNS).sortWithinPartitions(
        *TILE_KEY_COLUMNS, "asks"
    )


def _size_filtered_pairs(
    bounds: np.ndarray, asks: np.ndarray, size: np.ndarray, largest: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's (probe, build) pairs where neither size exceeds the other's ``largest``.

    Each of the two conditions selects a contiguous range of build rows under its own sort order.
    Only the shorter range is enumerated.
    """
    tile_idx = element_row_indices(np.diff(bounds))
    build_rows = np.flatnonzero(~asks)
    first = np.searchsorted(tile_idx[build_rows], tile_idx)
    offset = tile_idx * 2 * (size.max() + largest.max())
    sort_orders, lengths = [], []
    for value, limit in ((size, largest), (-largest, -size)):
        keys = (offset + value)[build_rows]
        sort_orders.append(build_rows[keys.argsort()])
        lengths.append(np.searchsorted(np.sort(keys), offset + limit, "right") - first)
    rows = np.concatenate(sort_orders)
    starts = first + np.argmin(lengths, axis=0) * len(build_rows)
    for left, positions in _row_pairs(starts, np.min(lengths, axis=0) * asks):
        right = rows[positions]
        within_limits = (size[left] <= largest[right]) & (size[right] <= largest[left])
        yield left[within_limits], right[within_limits]


def _earlier_band_codes(batch: pa.RecordBatch, band: np.ndarray) -> np.ndarray:
    """Encode bands so two rows' codes match only on shared bands before their bucket's band."""
    bands = _unpack_registers(batch).view(f"V{2 * REGISTERS_PER_BAND}")
    codes = np.unique(bands, return_inverse=True)[1].reshape(bands.shape)
    row_sentinels = ~np.arange(len(band))[:, None]
    return np.where(np.arange(NUM_BANDS) < band[:, None], codes, row_sentinels).astype(
        np.int32
    )


def _find_candidate_nodes(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes in each tile that have a candidate match in another component.

    Each pair is estimated only once, in the first band its nodes share.
    """

    def filter_candidates(batches: Batches) -> Iterator[Columns]:
        for batch, bounds in rebatch_by_group(batches, *TILE_KEY_COLUMNS):
            is_probe, outside_main, node, root, band, max_overlap, size = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in (
                    "asks",
                    "stray",
                    "node",
                    "root",
                    "band",
                    "reach",
                    "n_shingles",
                )
            )
            band_codes = _earlier_band_codes(batch, band)
            is_candidate = np.zeros(batch.num_rows, bool)
            max_size = max_partner_size(max_overlap, size, threshold).astype(np.int64)
            for left, right in _size_filtered_pairs(bounds, is_probe, size, max_size):
                cross_component = (root[left] != root[right]) & (
                    ~outside_main[right] | (node[left] < node[right])
                )
                left = left[cross_component]
                right = right[cross_component]
                is_first_band = (band_codes[left] != band_codes[right]).all(axis=1)
                left, right, _ = _filter_candidate_pairs(
                    batch, left[is_first_band], right[is_first_band], threshold
                )
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    schema = "bucket long, row long, column long, asks boolean, node long, root long"
    return map_batches(_partition_by_tile(tiles), filter_candidates, schema)


def _verify_tiles(candidates: DataFrame, threshold: float) -> DataFrame:
    """Intersect the full shingle sets across each tile's two sides and link matching components."""

    def verify_batches(batches: Batches) -> Iterator[Columns]:
        for batch, bounds in rebatch_by_group(batches, *TILE_KEY_COLUMNS):
            edges = []
            for start, stop in pairwise(bounds.tolist()):
                tile = batch[start:stop]
                num_build = tile["asks"].false_count
                roots = tile["root"].to_numpy()
                sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
                shingles = tile["shingles"].flatten().to_numpy()
                overlap = intersection_sizes(
                    shingles, lengths_to_bounds(sizes), num_build
                )
                total_size = np.add.outer(sizes[:num_build], sizes[num_build:])
                left, right = meets_similarity_threshold(
                    overlap, total_size, threshold
                ).nonzero()
                edges.append(roots[[left, num_build + right]])
            yield spanning_forest_edges(np.hstack(edges))

    return map_batches(
        _partition_by_tile(candidates), verify_batches, "node long, parent long"
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles, bounds = build_shingle_sets(batch["text"], shingle_words)
        return dict(
            node=batch["node"], shingles=to_list_array(shingles.view(np.int64), bounds)
        )

    return map_text_batches(texts, shingle_batch, "node long, shingles array<long>")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    joined = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("other", "other_shingles"), "other"
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("other_shingles")
    return joined.filter(
        meets_similarity_threshold(overlap, total_size, threshold)
    ).select("node", "other")


def _find_component_roots(
    space: Workspace,
    texts: DataFrame,
    nodes: DataFrame,
    shingle_words: int,
    threshold: float,
    tile: int,
) -> DataFrame:
    members = _assign_lsh_buckets(space, nodes)
    candidates = space.table(nodes.join(members.select("node"), "node", "left_semi"))
    candidate_texts = texts.join(
        candidates.select("node", *DOCUMENT_KEY_COLUMNS), DOCUMENT_KEY_COLUMNS
    ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    shingle_sets = space.table(_compute_shingle_sets(candidate_texts, shingle_words))
    sketches = candidates.select("node", "n_shingles", "sketch")

    candidate_pairs = _sorted_neighbourhood_pairs(
        members.join(sketches, "node"), threshold
    )
    roots = components(space, _verify_pairs(candidate_pairs, shingle_sets, threshold))

    sets_with_roots = shingle_sets.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    filtered_members = members.join(
        filter_candidate_sets(space, sets_with_roots, threshold), "node"
    )
    tiles = _build_tiles(space, space.table(filtered_members), tile).join(
        sketches, "node"
    )
    new_edges = _verify_tiles(
        _find_candidate_nodes(tiles, threshold).join(shingle_sets, "node"), threshold
    )
    return components(space, roots.union(new_edges))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    tile: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if the Jaccard similarity of their word shingle sets is at least
    ``threshold``. The LSH bands are tuned for 0.8 or higher, where the false negative rate is below
    one in a million; at 0.6 it is one in 25. Each connected component is identified by its smallest
    ``doc_id``, and that document is kept.

    A text with fewer than ``shingle_words`` words is a single shingle. Null texts and texts with no
    words have no shingles, match nothing and are kept. Long texts are not truncated. Null ids sort
    last, and different texts with the same id are ordered by hash. Rows with the same id and text
    count as one document and each get its result. Empty input returns no rows, and other columns
    are ignored.
    """
    texts = select_keyed_texts(docs)
    doc_key = F.struct(*DOCUMENT_KEY_COLUMNS)
    with workspace(docs.sparkSession) as space:
        sketches = space.table(_compute_sketches(texts, shingle_words))
        distinct_sets = sketches.filter("n_shingles > 0").groupBy(
            *DIGEST_COLUMNS, "n_shingles", "sketch"
        )
        distinct_sets = distinct_sets.agg(F.min(doc_key).alias("first")).select(
            "*", "first.*"
        )
        nodes = space.table(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )

        roots = _find_component_roots(
            space, texts, nodes, shingle_words, threshold, tile
        )
        nodes_with_roots = nodes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        nodes_with_roots = space.table(
            nodes_with_roots.select(*DIGEST_COLUMNS, "first", "root")
        )
        canonical_docs = space.table(
            nodes_with_roots.groupBy("root").agg(F.min("first").alias("keeper"))
        )
        labels = nodes_with_roots.join(canonical_docs, "root").select(
            *DIGEST_COLUMNS, "keeper"
        )
        labelled = sketches.join(labels, DIGEST_COLUMNS, "left")
        labelled = labelled.withColumn("keeper", F.coalesce("keeper", doc_key))
        component_id = doc_id_from_key(F.col("keeper")).alias("component_id")
        is_canonical = (F.col("keeper") == doc_key).alias("kept")
        return materialize(
            labelled.select(
                doc_id_from_key(),
                "n_shingles",
                component_id,
                is_canonical,
                *DOCUMENT_KEY_COLUMNS,
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep one unmodified row from each group found by ``find_near_duplicate_groups``.

    Rows with the same id and text are also deduplicated.
    """
    duplicates = find_near_duplicate_groups(docs, shingle_words, threshold).filter(
        "not kept"
    )
    return unnest_row(
        join_to_documents(
            docs, duplicates.select(*DOCUMENT_KEY_COLUMNS), "left_anti"
        ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    )
