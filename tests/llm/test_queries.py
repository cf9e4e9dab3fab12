"""Check every column of the queries that have no reference SQL against plain Python."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from closebook.llm import queries
from closebook.llm.decontamination import find_closest_passage
from closebook.llm.tokenizer_files import (
    BYTE_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    read_tokenizer,
)
from tests.llm.support import ascii_lower, words_of
from tests.support import count_rows, get_sample_dir

SAMPLE_DATASET = "sf0.001"


def read_column_mapping(table, *columns):
    arrow_table = pq.read_table(f"{get_sample_dir(SAMPLE_DATASET)}/{table}.parquet")
    return dict(zip(*(arrow_table[column].to_pylist() for column in columns)))


@pytest.fixture(scope="module")
def texts():
    return {
        doc_id: text or ""
        for doc_id, text in read_column_mapping("documents", "doc_id", "text").items()
    }


@pytest.fixture
def answers(spark, texts):
    def run_query(query):
        rows = query(spark, get_sample_dir(SAMPLE_DATASET)).collect()
        assert sorted(row.doc_id for row in rows) == sorted(texts)
        return [(row, texts[row.doc_id]) for row in rows]

    return run_query


def encode_texts(spark, tokenizer_file, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer(spark, tokenizer_file))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def test_shard_placement(answers):
    slots_by_shard = defaultdict(list)
    for row, text in answers(queries.shard_placement):
        assert (row.size, row.text_crc32) == (
            len(text.encode()) + 1,
            crc32(text.encode()),
        )
        assert row.law == "key" and row.grown_shard in (row.shard, 8)
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(8))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_benchmark_leaks(answers):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    items = {
        item_id: tokenize(text)
        for item_id, text in read_column_mapping("benchmark", "item_id", "text").items()
    }
    for row, text in answers(queries.benchmark_leaks):
        words, vocabulary = tokenize(text), set(tokenize(text))
        # Each item word missing from the text costs an edit, giving a lower bound on the distance.
        missing_counts = {
            item_id: sum(word not in vocabulary for word in item)
            for item_id, item in items.items()
        }
        candidate_ids = (
            item_id
            for item_id, item in items.items()
            if missing_counts[item_id] <= len(item) // 5
        )
        distances = (
            (find_closest_passage(items[item_id], words)[0], item_id)
            for item_id in candidate_ids
        )
        matches = sorted(
            match for match in distances if match[0] <= len(items[match[1]]) // 5
        )
        assert (row.contaminated, row.n_items) == (bool(matches), len(matches))
        assert (row.distance, row.item_id) == min(matches, default=(None, None))


def test_packed_sequences(spark, texts):
    expected = Counter()
    for doc_id, ids in encode_texts(spark, BYTE_TOKENIZER_FILE, texts).items():
        ids = np.array([*ids, 2], "<u4")
        bounds = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
            expected[doc_id, piece, start, end - start, crc32(ids[start:end])] += 1
    packed_df = queries.packed_sequences(spark, get_sample_dir(SAMPLE_DATASET))
    assert (
        count_rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )


def test_language_model_scores(answers, texts):
    tokens = {
        doc_id: [*words_of(ascii_lower(text)), None] for doc_id, text in texts.items()
    }
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    train_counts = Counter(
        token for doc_id in texts.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = train_counts.total()
    for row, _ in answers(queries.language_model_scores):
        token_counts = [train_counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        probs = (
            (count + 1) / (total + len(train_counts) + 1) for count in token_counts
        )
        assert (
            row.base_score == pytest.approx(sum(map(math.log10, probs)))
            and row.score < 0
        )


def test_repeated_bytes(answers, texts):
    def hash_windows(data):
        return [hash(data[start : start + 200]) for start in range(len(data) - 199)]

    window_counts = Counter(
        window for text in texts.values() for window in hash_windows(text.encode())
    )
    for row, text in answers(queries.repeated_bytes):
        is_repeated = np.zeros(len(data := text.encode()), bool)
        for start, window in enumerate(hash_windows(data)):
            if window_counts[window] > 1:
                is_repeated[start : start + 200] = True
        num_spans = (np.diff(is_repeated, prepend=0) == 1).sum()
        remaining_bytes = np.frombuffer(data, np.uint8)[~is_repeated]
        assert row[1:] == (
            len(data),
            is_repeated.sum(),
            num_spans,
            sha256(remaining_bytes).hexdigest(),
        )


def test_document_token_counts(spark, answers, texts):
    token_ids = encode_texts(spark, WORD_TOKENIZER_FILE, texts)
    for row, text in answers(queries.document_token_counts):
        assert row[1:] == (
            len(text.encode()),
            len(token_ids[row.doc_id]),
            len(token_ids[row.doc_id]) > 2048,
        )
