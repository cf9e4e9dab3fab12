"""Byte-level token alignment between two tokenizers, for cross-tokenizer model distillation.

Two tokens are linked if their byte spans overlap, and the text is split into groups at the token
boundaries that both sides share. Both come from a two-pointer merge of the token end offsets. The
merge is vectorized: one state array holds the pointers of every document in a batch, and each step
advances them all. Long documents are split at word boundaries into several lanes, which are merged
in parallel, so that one document does not keep the loop running after the others have finished.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    element_row_indices,
    find_run_bounds,
)
from closebook.llm.batches import (
    Batches,
    Columns,
    split_batches_by_size,
    map_batches,
    cache_per_worker,
)
from closebook.llm.tokenizer_pair import TokenizerPair, validate_wordwise_tokenization
from closebook.llm.workspace import workspace
from closebook.sources.scratch import materialize

WORDS_PER_LANE = 64
TEXT_BYTES_PER_BATCH = 1 << 19

# Broadcast the pair counts up to this many rows (about 100 MB in memory); shuffle larger tables.
MAX_BROADCAST_PAIRS = 2_000_000

COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
PAIR_COLUMNS = ["pairs", "pair_links"]
ALIGNMENT_COLUMN_TYPES = {
    **dict.fromkeys(COUNT_COLUMNS, "long"),
    **dict.fromkeys(
        ["ids_a", "ids_b", "links_a", "links_b", "cuts_a", "cuts_b"], "array<int>"
    ),
    "groups": "string",
    "pairs": "array<long>",
    "pair_links": "array<int>",
}
# The separator after a token id: within a side, after side A, after a group, and after a document.
SEPARATORS = (",", "|", ";", "")


class TokenLinks(NamedTuple):
    """The indices of the linked tokens, in text order, and a mask of the links that end a group."""

    a: np.ndarray
    b: np.ndarray
    cuts: np.ndarray


def merge_token_boundaries(
    ends_a: np.ndarray, ends_b: np.ndarray, lanes_a: np.ndarray, lanes_b: np.ndarray
) -> TokenLinks:
    """Merge the token end offsets of all lanes at once. A lane covers the same bytes on both sides.

    The sum of the two pointers increases with every step, so it is a unique output slot per link.
    """
    linked_a = np.full(len(ends_a) + len(ends_b), -1)
    ends_group = np.zeros(len(linked_a), bool)
    state = np.array([lanes_a[:-1], lanes_b[:-1], lanes_a[1:]])
    while (active := state[0] < state[2]).any():
        a, b, _ = state = state if active.all() else state.compress(active, axis=1)
        end_a, end_b, slot = ends_a[a], ends_b[b], a + b
        linked_a[slot], ends_group[slot] = a, end_a == end_b
        a += end_a <= end_b
        b += end_b <= end_a
    slots = np.flatnonzero(linked_a >= 0)
    return TokenLinks(linked_a[slots], slots - linked_a[slots], ends_group[slots])


class _Aligner:
    """Token aligner whose tokenizers and lookup table are reused across batches on a worker."""

    def __init__(self, byte_tokenizer: str, sentencepiece_model: bytes) -> None:
        self._tokenizers = TokenizerPair(byte_tokenizer, sentencepiece_model)
        self._id_count = self._tokenizers.id_count
        self._spelt = pa.array(
            f"{n}{sep}" for n in range(self._id_count) for sep in SEPARATORS
        )

    def align(self, texts: pa.Array) -> Columns:
        a, b, word_bounds = self._tokenizers.encode(texts)
        lanes = np.union1d(word_bounds, np.arange(0, word_bounds[-1], WORDS_PER_LANE))
        links = merge_token_boundaries(a.ends, b.ends, a.words[lanes], b.words[lanes])
        cuts = links.a[links.cuts] + 1, links.b[links.cuts] + 1
        link_bounds = np.searchsorted(links.a, a.words[word_bounds])
        group_bounds = np.searchsorted(cuts[0], a.words[word_bounds], "right")

        result = dict(n_groups=np.diff(group_bounds), n_links=np.diff(link_bounds))
        for side, tokens, side_links, side_cuts in zip("ab", (a, b), links, cuts):
            token_bounds = tokens.words[word_bounds]
            result[f"n_{side}"] = np.diff(token_bounds)
            result[f"ids_{side}"] = to_list_array(tokens.ids, token_bounds)
            for name, indices, doc_bounds in (
                ("links", side_links, link_bounds),
                ("cuts", side_cuts, group_bounds),
            ):
                local_indices = indices - np.repeat(
                    token_bounds[:-1], np.diff(doc_bounds)
                )
                result[f"{name}_{side}"] = to_list_array(local_indices, doc_bounds)
        result["groups"] = self._groups(
            a.ids, b.ids, cuts, a.words[word_bounds] + b.words[word_bounds]
        )
        return result | self._pairs(a.ids[links.a], b.ids[links.b], link_bounds)

    def _groups(
        self, ids_a: np.ndarray, ids_b: np.ndarray, cuts: tuple, doc_bounds: np.ndarray
    ) -> pa.Array:
        """Serialize each document's token ids as a delimited string, group by group."""
        sizes = np.diff(np.column_stack(cuts), axis=0, prepend=0).ravel()
        is_side_a = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        codes = np.empty(len(is_side_a), np.int32)
        last_indices = np.cumsum(sizes) - 1
        codes[is_side_a], codes[~is_side_a] = ids_a, ids_b
        codes *= len(SEPARATORS)
        codes[last_indices[0::2]] += 1
        codes[last_indices[1::2]] += 2
        codes[doc_bounds[1:][np.diff(doc_bounds) > 0] - 1] += 1
        data, byte_bounds = flatten_bytes(self._spelt.take(codes))
        return to_binary_array(data, byte_bounds[doc_bounds]).view(pa.string())

    def _pairs(
        self, ids_a: np.ndarray, ids_b: np.ndarray, doc_bounds: np.ndarray
    ) -> Columns:
        id_bits = self._id_count.bit_length()
        keys = np.sort(
            (element_row_indices(np.diff(doc_bounds)) << id_bits | ids_a) << id_bits
            | ids_b
        )
        run_bounds = find_run_bounds(keys)
        mask = (1 << id_bits) - 1
        distinct_keys = keys[run_bounds[:-1]]
        bounds = np.searchsorted(run_bounds, doc_bounds)
        pairs = (distinct_keys >> id_bits & mask) << 32 | distinct_keys & mask
        return dict(
            pairs=to_list_array(pairs, bounds),
            pair_links=to_list_array(np.diff(run_bounds), bounds),
        )


def align_tokens(
    docs_df: DataFrame,
    byte_tokenizer: str,
    sentencepiece_model: bytes,
    columns: Sequence[str] = tuple(ALIGNMENT_COLUMN_TYPES),
) -> DataFrame:
    """Align each document's tokens without a shuffle, returning ``doc_id`` and ``columns``.

    Side A is the text, prefixed with a space, encoded by ``byte_tokenizer``, the JSON of a
    byte-level tokenizer. Side B is the text encoded by ``sentencepiece_model``, which adds that
    space itself. Special token strings are treated as plain text.

    - ``ids_a`` and ``ids_b`` are the token ids, with lengths ``n_a`` and ``n_b``.
    - ``links_a`` and ``links_b`` are the zero-based indices of the ``n_links`` overlapping pairs.
    - ``cuts_a`` and ``cuts_b`` are the cumulative token counts at the end of each of the
      ``n_groups`` groups, and ``groups`` serializes their ids as ``a1,a2|b1;a3|b2,b3``.
    - ``pairs`` are the distinct linked id pairs, with A's id in the upper 32 bits, and
      ``pair_links`` is the number of links for each pair.

    A text yields zero counts and empty values if it is null, empty or invalid UTF-8, or if either
    side's tokens do not round-trip to it. Long texts are not truncated. Each input row produces one
    output row, including duplicates and rows with null ids. Empty input returns no rows, and other
    columns are ignored.
    """
    validate_wordwise_tokenization(byte_tokenizer, sentencepiece_model)
    get_aligner = cache_per_worker(
        docs_df.sparkSession, _Aligner, byte_tokenizer, sentencepiece_model
    )

    def align_partition(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_size(batches, limit=TEXT_BYTES_PER_BATCH):
            yield get_aligner().align(batch["text"]) | dict(doc_id=batch["doc_id"])

    prefixed_text = F.when(
        F.is_valid_utf8("text") & (F.col("text") != ""), F.concat(F.lit(" "), "text")
    )
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), prefixed_text.otherwise("").alias("text")
    )
    ddl_fields = (f"{name} {ALIGNMENT_COLUMN_TYPES[name]}" for name in columns)
    return map_batches(
        texts_df, align_partition, ", ".join(["doc_id long", *ddl_fields])
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` that contain each linked ``pair`` of ``id_a`` and ``id_b``.

    ``is_best`` flags the most frequent pairs for each ``id_a``, including ties. These pairs map
    one vocabulary onto the other.
    """
    counts_df = (
        aligned_df.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    )
    counts_df = counts_df.selectExpr(
        "pair",
        "int(pair >> 32) AS id_a",
        "int(pair & 4294967295) AS id_b",
        "count AS documents",
    )
    # Each window partition is bounded by the size of side B's vocabulary.
    max_documents = F.max("documents").over(Window.partitionBy("id_a"))
    return counts_df.withColumn("is_best", F.col("documents") == max_documents)


def with_link_support(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace each row's pair columns with corpus-wide frequency statistics for its links.

    ``count_sum`` sums the document counts from ``count_links`` over the row's links, and ``n_best``
    counts its links flagged ``is_best``. Both are 0 for a row without tokens, and overwrite existing
    columns of the same name. Duplicate rows are counted separately, and other columns pass through.
    """
    passthrough_columns = aligned_df.drop(*PAIR_COLUMNS, "n_best", "count_sum").columns
    row_id = F.monotonically_increasing_id().alias("number")
    with workspace(aligned_df.sparkSession) as scratch:
        rows_df = scratch.table(
            aligned_df.select(
                row_id, F.struct(*passthrough_columns).alias("row"), *PAIR_COLUMNS
            )
        )
        counts = scratch.write(
            count_links(rows_df).select("pair", "documents", "is_best")
        )
        counts_df = counts.rows.hint(
            "broadcast" if counts.count <= max_broadcast_pairs else "merge"
        )
        link_count = F.col("links").cast("long")
        support_df = (
            rows_df.select(
                "number", "pair_links", F.posexplode("pairs").alias("at", "pair")
            )
            .select("number", "pair", F.get("pair_links", "at").alias("links"))
            .join(counts_df, "pair")
            .groupBy("number")
            .agg(
                F.sum(link_count * F.col("is_best").cast("int")).alias("n_best"),
                F.sum(link_count * F.col("documents")).alias("count_sum"),
            )
        )
        support_columns = (
            F.zeroifnull(name).alias(name) for name in ("n_best", "count_sum")
        )
        return materialize(
            rows_df.join(support_df, "number", "left").select("row.*", *support_columns)
        )
