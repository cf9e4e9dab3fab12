"""Compute exact token counts with a finite-state transducer, without materializing tokens.

Texts are split into fixed-length chunks, regardless of word boundaries. Each chunk defines a map
from its entry state to its exit state and emitted token count. All chunks are processed in parallel
and their maps are composed with a parallel prefix scan, so one very long text takes no more steps
than many short ones.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import lengths_to_bounds
from closebook.llm.batches import Columns, map_text_batches, cache_per_worker
from closebook.llm.corpus import text_or_empty
from closebook.llm.transducer import START_STATE, Transducer, validate_compilable

CHUNK_LENGTH = 192
STATE_BITS = 32


def build_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build each chunk's transition map for every possible exit state of the previous chunk.

    Returns the sorted entries, each packing a chunk index and a state into one integer, along with
    the next chunk's entry that each one leads to and the number of tokens emitted.
    """
    entries, exits, counts = (np.empty(0, np.int64) for _ in range(3))
    frontier = np.arange(len(chunks)) << STATE_BITS | START_STATE
    while len(frontier):
        chunk_ids, states = np.divmod(frontier, 1 << STATE_BITS)
        states, emitted_counts = transducer.run(states, chunks[chunk_ids])
        next_entries = chunk_ids + 1 << STATE_BITS | states
        entries = np.append(entries, frontier)
        exits = np.append(exits, next_entries)
        counts = np.append(counts, emitted_counts)
        frontier = np.setdiff1d(next_entries[chunk_ids + 1 < len(chunks)], entries)
    order = np.argsort(entries)
    return entries[order], exits[order], counts[order]


def scan_token_counts(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the token count from each entry to the end sentinel at index ``len(successors)``.

    Uses pointer jumping: each step composes every map with its successor, doubling the chunks spanned.
    """
    end = len(successors)
    successors = np.append(successors, end)
    counts = np.append(counts, 0)
    while (successors < end).any():
        successors, counts = successors[successors], counts + counts[successors]
    return counts


def count_tokens_per_text(
    transducer: Transducer, texts: list[str], chunk_length: int
) -> np.ndarray:
    """Return the number of tokens in each text."""
    transducer.trim()
    prepared_texts = [transducer.prepare(text) for text in texts]
    # Pad each text with at least one space to end its last word and reset to the start state.
    chunk_counts = [len(text) // chunk_length + 1 for text in prepared_texts]
    padded = "".join(
        text.ljust(n_chunks * chunk_length)
        for text, n_chunks in zip(prepared_texts, chunk_counts)
    )
    chunks = np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(-1, chunk_length)
    entries, exits, counts = build_state_maps(transducer, chunks)
    remaining_tokens = scan_token_counts(np.searchsorted(entries, exits), counts)
    return -np.diff(
        remaining_tokens[
            np.searchsorted(
                entries, lengths_to_bounds(chunk_counts) << STATE_BITS | START_STATE
            )
        ]
    )


def count_tokens(
    docs: DataFrame, tokenizer_json: str, chunk_length: int = CHUNK_LENGTH
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    ``tokenizer_json`` defines a lowercasing BPE tokenizer with end-of-word markers. Counts match the
    ``tokenizers`` library without BOS or EOS tokens. A special token in the text counts as one token.

    Rows are processed independently with no shuffle, so null or duplicate ids, duplicate rows and
    empty input need no special handling. Null and empty texts have 0 tokens, long texts are not
    truncated, and invalid UTF-8 is tokenized as U+FFFD. Other columns are ignored.
    """
    validate_compilable(tokenizer_json)
    get_transducer = cache_per_worker(docs.sparkSession, Transducer, tokenizer_json)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        counts = count_tokens_per_text(
            get_transducer(), batch["text"].to_pylist(), chunk_length
        )
        return dict(doc_id=batch["doc_id"], n_bytes=batch["n_bytes"], n_tokens=counts)

    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        F.octet_length(text_or_empty()).alias("n_bytes"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    return map_text_batches(
        texts_df, count_batch, "doc_id long, n_bytes long, n_tokens long", limit=4 << 20
    )
