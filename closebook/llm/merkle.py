"""Merkle tree document fingerprints, using only built-in Spark functions.

Text is split into sections on blank lines, then into paragraphs on newlines, then into sentences,
so even a single-paragraph text has multiple branches. A node's hash is the SHA-256 of its level
name and its children's hashes. Every split is lossless, so two root hashes are equal if and only if
the texts are equal, and subtrees with different hashes show where a text was edited.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.corpus import unnest_row, text_or_empty

# (child field name, separator regex) for each tree level, starting at the root.
LEVELS = (("sections", r"\n\n"), ("paragraphs", r"\n"), ("sentences", r" (?<=[.!?] )"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, avoiding Spark's re-evaluation on each reference in a lambda."""
    return F.transform(F.array(value), func)[0]


def build_merkle_tree(text: Column, depth: int = 0) -> Column:
    """Build a text's Merkle tree as nested ``sections``, ``paragraphs`` and ``sentences`` arrays.
    Every node, including the root, is a struct with a ``hash`` field."""
    if depth == len(LEVELS):
        return F.struct(F.sha2(text, 256).alias("hash"))
    level_name, separator = LEVELS[depth]
    return _evaluate_once(
        F.transform(
            F.split(text, separator), lambda part: build_merkle_tree(part, depth + 1)
        ),
        lambda children: F.struct(
            F.sha2(F.concat_ws("", F.lit(level_name), children["hash"]), 256).alias(
                "hash"
            ),
            children.alias(level_name),
        ),
    )


def _leaf_hashes(tree: Column) -> Column:
    paragraphs = F.flatten(tree["sections"]["paragraphs"])
    return F.flatten(paragraphs["sentences"])["hash"]


def jaccard_similarity(tree: Column, other: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two trees' distinct leaf hashes."""
    left = _leaf_hashes(tree)
    right = _leaf_hashes(other)
    similarity = F.size(F.array_intersect(left, right)) / F.size(
        F.array_union(left, right)
    )
    return F.when(tree["hash"] == other["hash"], 1.0).otherwise(similarity)


def _unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the nodes whose hash does not appear in ``other_nodes``.

    Sorting places each node directly after any match from ``other_nodes``. Duplicates of a node
    sort after its first occurrence, so the result is also deduplicated.
    """

    def with_index(side: Column, index_fn: Callable[[Column], Column]) -> Column:
        return F.transform(
            side,
            lambda node, i: F.struct(
                node["hash"].alias("hash"), index_fn(i).alias("at")
            ),
        )

    def first_occurrence_indices(combined: Column) -> Column:
        return F.filter(
            combined,
            lambda node, i: (node["at"] >= 0)
            & ~node["hash"].eqNullSafe(F.get(combined, i - 1)["hash"]),
        )["at"]

    def select_unmatched(source: Column) -> Column:
        combined = F.concat(
            with_index(source, lambda i: i),
            with_index(other_nodes, lambda i: F.lit(-1)),
        )
        indices = F.sort_array(
            _evaluate_once(F.sort_array(combined), first_occurrence_indices)
        )
        return F.transform(indices, lambda i: source[i])

    return _evaluate_once(nodes, select_unmatched)


def find_edited_paragraphs(tree: Column, base_tree: Column) -> Column:
    """Locate the paragraphs that are in ``tree`` but not in ``base_tree``.

    Returns zero-based ``section`` and ``paragraph`` indices. Only sections with different hashes
    are compared. A paragraph that only moved between those sections is not an edit, and one added
    several times is reported once. Swap the arguments to find deletions.
    """

    def index_paragraphs(section: Column, section_idx: Column) -> Column:
        paragraphs = F.transform(
            section["paragraphs"],
            lambda node, i: F.struct(
                node["hash"].alias("hash"),
                section_idx.alias("section"),
                i.alias("paragraph"),
            ),
        )
        return F.struct(section["hash"].alias("hash"), paragraphs.alias("paragraphs"))

    added = _unmatched_nodes(
        F.transform(tree["sections"], index_paragraphs), base_tree["sections"]
    )
    removed = _unmatched_nodes(base_tree["sections"], tree["sections"])
    edits = _unmatched_nodes(
        F.flatten(added["paragraphs"]), F.flatten(removed["paragraphs"])
    )
    return F.transform(edits, lambda node: node.dropFields("hash"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the root hash) and ``tree`` for each input row.

    Rows are processed independently, so null or duplicate ids, duplicate rows and empty input need
    no special handling. Null text has the same fingerprint as an empty string. Long texts are not
    truncated. Other columns are ignored.
    """
    trees = docs.select("doc_id", build_merkle_tree(text_or_empty()).alias("tree"))
    return trees.select("doc_id", F.col("tree.hash").alias("fingerprint"), "tree")


def compare_versions(docs: DataFrame, *version_cols: str) -> DataFrame:
    """Compare each row's ``text`` with the alternative versions in ``version_cols``.

    Adds ``fingerprint`` and, for each version column ``v``, ``v_fingerprint``, ``near_v`` (Jaccard
    similarity) and ``v_edits``. Existing columns with these names are overwritten; all others pass
    through. Edge cases are handled as in ``fingerprint_documents``.
    """
    trees = docs.select(
        F.struct("*").alias("row"),
        build_merkle_tree(text_or_empty()).alias("tree"),
        *(
            build_merkle_tree(text_or_empty(name)).alias(f"{name}_tree")
            for name in version_cols
        ),
    )
    base_tree = F.col("tree")
    output_cols = {"fingerprint": base_tree["hash"]}
    for name in version_cols:
        version_tree = F.col(f"{name}_tree")
        output_cols[f"{name}_fingerprint"] = version_tree["hash"]
        output_cols[f"near_{name}"] = jaccard_similarity(base_tree, version_tree)
        output_cols[f"{name}_edits"] = find_edited_paragraphs(version_tree, base_tree)
    return unnest_row(trees, **output_cols)
