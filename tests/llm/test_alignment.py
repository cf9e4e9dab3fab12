"""Test token alignment against a byte-level reference built on both tokenizer libraries."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from closebook.llm import tokenizer_pair
from closebook.llm.alignment import align_tokens, with_link_support
from closebook.llm.queries import token_alignments
from closebook.llm.tokenizer_files import (
    BYTE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    read_model,
    read_tokenizer,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, assign_ids, make_random_text
from tests.support import count_rows, get_sample_dir

TEXT_FRAGMENTS = [
    *"  \n\t 　\u0085aé1.漢🙂\x00",
    "'s",
    "the",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def definitions(spark):
    return read_tokenizer(spark, BYTE_TOKENIZER_FILE), read_model(
        spark, SENTENCEPIECE_MODEL_FILE
    )


def brute_force(definitions, texts):
    tokenizer_a = Tokenizer.from_str(definitions[0])
    tokenizer_b = SentencePieceProcessor(model_proto=definitions[1])
    tokenizer_a.encode_special_tokens = True

    def get_piece_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id).replace("▁", " ")
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.encode()
        )

    alignments = []
    for text in texts:
        ids_a, ids_b = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, ids_b)) != f" {text}".encode():
            ids_a = ids_b = []
        token_sizes = [len(tokenizer_a.id_to_token(n)) for n in ids_a], [
            len(get_piece_bytes(n)) for n in ids_b
        ]
        byte_to_token = [
            [i for i, size in enumerate(side) for _ in range(size)]
            for side in token_sizes
        ]
        links = sorted(set(zip(*byte_to_token)))
        shared_ends = sorted(
            set(accumulate(token_sizes[0])) & set(accumulate(token_sizes[1]))
        )
        cuts = [[side[end - 1] + 1 for end in shared_ends] for side in byte_to_token]
        groups_by_side = [
            [
                ",".join(map(str, ids[start:stop]))
                for start, stop in pairwise([0, *side_cuts])
            ]
            for ids, side_cuts in zip((ids_a, ids_b), cuts)
        ]
        alignments.append(
            dict(
                ids_a=ids_a,
                ids_b=ids_b,
                n_a=len(ids_a),
                n_b=len(ids_b),
                n_links=len(links),
            )
            | dict(links_a=[i for i, _ in links], links_b=[j for _, j in links])
            | dict(cuts_a=cuts[0], cuts_b=cuts[1], n_groups=len(shared_ends))
            | dict(groups=";".join(map("|".join, zip(*groups_by_side))))
        )

    def get_id_pairs(row):
        return [
            (row["ids_a"][i], row["ids_b"][j])
            for i, j in zip(row["links_a"], row["links_b"])
        ]

    counts = Counter(pair for row in alignments for pair in set(get_id_pairs(row)))
    max_counts = defaultdict(int)
    for (id_a, _), count in counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    for row in alignments:
        row["count_sum"] = sum(counts[pair] for pair in get_id_pairs(row))
        row["n_best"] = sum(
            counts[pair] == max_counts[pair[0]] for pair in get_id_pairs(row)
        )
    return alignments


@pytest.mark.parametrize("most_broadcast", [1 << 20, 0], ids=["broadcast", "shuffled"])
def test_links_groups_and_counts_match_brute_force(spark, definitions, most_broadcast):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(600)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " ",
        "end ",
        "a ▁ b",
        make_random_text(1, 20_000),
        "x" * 5000,
        *[make_random_text(2, 50)] * 3,
    ]
    rows = assign_ids(texts)
    aligned_df = align_tokens(documents(spark, rows), *definitions)
    actual = (
        with_link_support(aligned_df, most_broadcast)
        .orderBy("doc_id")
        .drop("doc_id")
        .collect()
    )
    assert [row.asDict() for row in actual] == brute_force(definitions, texts)


def test_handles_null_ids_duplicates_invalid_utf8_and_empty_input(spark, definitions):
    docs_df = documents(spark, [(None, "the"), (1, "the"), (1, "the")])
    # Synthetic row whose text is not valid UTF-8.
    invalid_df = spark.sql("SELECT 2L AS doc_id, string(X'61FF') AS text")
    result_df = with_link_support(
        align_tokens(docs_df.unionByName(invalid_df, True), *definitions)
    )
    expected = {(None, 1, 3): 1, (1, 1, 3): 2, (2, 0, 0): 1}
    assert count_rows(result_df, "doc_id", "n_links", "count_sum") == expected
    assert (
        with_link_support(align_tokens(docs_df.limit(0), *definitions)).collect() == []
    )


def test_word_cache_eviction_does_not_change_token_ids(definitions, monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "MOST_REMEMBERED_IDS", 10)
    pair = tokenizer_pair.TokenizerPair(*definitions)
    before, _, after = (
        pair.encode(pa.array([f" {make_random_text(seed, 99)}"])) for seed in (1, 2, 1)
    )
    assert [side.ids.tolist() for side in before[:2]] == [
        side.ids.tolist() for side in after[:2]
    ]


def test_token_alignments_query_matches_brute_force(spark, definitions):
    data_dir = get_sample_dir("sf0.001")
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    actual = token_alignments(spark, data_dir).orderBy("doc_id").collect()
    expected = brute_force(definitions, docs["text"].to_pylist())
    for row, doc_id, expected_row in zip(
        actual, docs["doc_id"].to_pylist(), expected, strict=True
    ):
        digest = (
            expected_row["groups"]
            and hashlib.sha256(expected_row["groups"].encode()).hexdigest()
        )
        assert (
            row.asDict().items()
            <= (expected_row | dict(doc_id=doc_id, groups_sha256=digest)).items()
        )
