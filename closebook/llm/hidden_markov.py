"""Text scoring with a hidden Markov language model, trained on the corpus by Baum-Welch.

A state emits a symbol: either a frequent word or a class of rare words bucketed by suffix. A class
then emits one of its words according to add-one smoothed counts, with one extra outcome for all
out-of-vocabulary words. This keeps the broadcast model at a fixed size, while the word counts,
which grow with the corpus, stay in a table. Words are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    to_list_array,
    element_row_indices,
    ranges,
)
from closebook.llm.batches import (
    Batches,
    Columns,
    split_batches_by_size,
    map_batches,
    map_text_batches,
    cache_per_worker,
)
from closebook.llm.corpus import text_or_empty
from closebook.llm.hashing import hash_slices
from closebook.llm.words import Words, find_frequency_cutoff, split_words
from closebook.llm.workspace import Workspace, workspace
from closebook.sources.scratch import materialize

NUM_STATES = 8
NUM_ITERATIONS = 4
MAX_FREQUENT_WORDS = 64_000

# Symbols are 16-bit ids: rare-word classes first, then the end-of-text symbol, then frequent words.
NUM_RARE_CLASSES = 1024
END_SYMBOL = NUM_RARE_CLASSES
FIRST_WORD_SYMBOL = END_SYMBOL + 1
SUFFIX_BYTES = 3

# Training vectorizes long texts over chunks of this many tokens. This does not affect the counts.
TRAINING_CHUNK_LENGTH = 128
# Chosen so a batch of transfer matrices fits in the CPU cache and cannot underflow between rescales.
CHUNKS_PER_BATCH = 256
RESCALING_STEPS = 8

SEED_TOKENS = 200
INITIAL_SELF_TRANSITION_ODDS = 128


class HiddenMarkovModel(NamedTuple):
    """Initial state, transition and emission probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


class Vocabulary(NamedTuple):
    """Training statistics: the word count table, and token and outcome counts per symbol."""

    counts: DataFrame
    frequent: Callable[[], pd.Index]
    tokens: np.ndarray
    outcomes: np.ndarray
    distinct: int


def _to_time_major(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sequence order (longest first), time-major symbols and sequence count per step."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    step_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    return (
        order,
        symbols[
            bounds[order][ranges(0, step_sizes)] + element_row_indices(step_sizes)
        ].astype(np.intp),
        step_sizes,
    )


def _emission_probabilities(
    model: HiddenMarkovModel, observations: np.ndarray, step_sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """For each time step, yield the per-state probability of every active sequence's symbol."""
    for start, stop in pairwise(accumulate(step_sizes.tolist(), initial=0)):
        yield model.emissions.take(observations[start:stop], axis=1)


def _forward_pass(
    model: HiddenMarkovModel, step_emissions: Iterable[np.ndarray], prior: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run the scaled forward algorithm, yielding each step's beliefs, emissions and scale factors."""
    transitions_t = model.transitions.T.copy()
    for emission_probs in step_emissions:
        belief = prior[:, : emission_probs.shape[1]] * emission_probs
        scale = belief.sum(axis=0)
        belief /= scale
        yield belief, emission_probs, scale
        prior = transitions_t @ belief


def log10_likelihoods(
    model: HiddenMarkovModel, symbols: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each sequence's log10 likelihood, marginalized over all state paths."""
    order, observations, step_sizes = _to_time_major(symbols, bounds)
    scales, offset = np.empty(len(observations)), 0
    for _, _, scale in _forward_pass(
        model,
        _emission_probabilities(model, observations, step_sizes),
        model.start[:, None],
    ):
        scales[offset : offset + len(scale)] = scale
        offset += len(scale)
    return np.bincount(order[ranges(0, step_sizes)], np.log10(scales))


def _transfer_matrices(
    model: HiddenMarkovModel, step_emissions: list[np.ndarray], first_chunk: int
) -> np.ndarray:
    """Compute transfer matrices for the batch of chunks starting at ``first_chunk``. Each holds
    P(chunk's symbols, next state | initial state), up to a per-chunk scale factor."""
    num_states = len(model.start)
    transitions_t = model.transitions.T.copy()
    batch_emissions = [
        emission_probs[:, None, first_chunk : first_chunk + CHUNKS_PER_BATCH]
        for emission_probs in step_emissions
    ]
    active = np.repeat(
        np.eye(num_states)[:, :, None], batch_emissions[0].shape[2], axis=2
    )
    finished = []
    for step, emission_probs in enumerate(batch_emissions):
        finished.append(active[:, :, emission_probs.shape[2] :].copy())
        active = active[:, :, : emission_probs.shape[2]] * emission_probs
        active = (transitions_t @ active.reshape(num_states, -1)).reshape(active.shape)
        if step % RESCALING_STEPS == 0:
            # All transition probabilities are positive, so one state's row gives the scale of all.
            active *= 1 / active[0].sum(axis=0)
    return np.concatenate([active, *reversed(finished)], axis=2)


def _chunk_boundary_vectors(
    model: HiddenMarkovModel, transfers: np.ndarray, chunk_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the forward vector at the start of each chunk and the backward vector at its end."""
    bounds = lengths_to_bounds(chunk_counts)
    num_chunks = transfers.shape[2]
    alpha = np.tile(model.start[:, None], num_chunks)
    beta = np.ones((len(model.start), num_chunks))
    for offset in range(1, chunk_counts.max()):
        alpha_index = bounds[:-1][chunk_counts > offset] + offset
        beta_index = bounds[1:][chunk_counts > offset] - 1 - offset
        forward = np.einsum(
            "tfr,fr->tr", transfers[:, :, alpha_index - 1], alpha[:, alpha_index - 1]
        )
        backward = np.einsum(
            "tfr,tr->fr", transfers[:, :, beta_index + 1], beta[:, beta_index + 1]
        )
        alpha[:, alpha_index] = forward / forward.sum(axis=0)
        beta[:, beta_index] = backward / backward.sum(axis=0)
    return alpha, beta / (beta * np.roll(alpha, -1, axis=1)).sum(axis=0)


def expected_counts(
    model: HiddenMarkovModel,
    symbols: np.ndarray,
    bounds: np.ndarray,
    run: int = TRAINING_CHUNK_LENGTH,
) -> np.ndarray:
    """Compute the expected start, transition and emission counts of each state (the E-step).

    Sequences are split into chunks of ``run`` symbols, processed in lockstep. Forward and backward
    vectors are propagated across chunk boundaries, so the counts equal those of the full sequences.
    """
    chunk_counts = -(-np.diff(bounds) // run)
    chunk_index = ranges(0, chunk_counts)
    chunk_bounds = np.append(
        np.repeat(bounds[:-1], chunk_counts) + chunk_index * run, bounds[-1]
    )
    order, observations, step_sizes = _to_time_major(symbols, chunk_bounds)
    step_emissions = list(_emission_probabilities(model, observations, step_sizes))
    transfers = [
        _transfer_matrices(model, step_emissions, first_chunk)
        for first_chunk in range(0, len(order), CHUNKS_PER_BATCH)
    ]
    alpha, beta = _chunk_boundary_vectors(
        model, np.dstack(transfers)[:, :, np.argsort(order)], chunk_counts
    )
    beta = beta[:, order]
    has_next = np.roll(chunk_index, -1)[order] > 0

    forward_steps = list(_forward_pass(model, step_emissions, alpha[:, order]))
    transition_weights = np.zeros_like(model.transitions)
    for belief, emission_probs, scale in reversed(forward_steps):
        active = slice(len(scale))
        transition_weights += (belief * has_next[active]) @ beta[:, active].T
        backward = model.transitions @ beta[:, active]
        belief *= backward
        beta[:, active], has_next[active] = emission_probs * backward / scale, True
    posteriors = np.hstack([belief for belief, _, _ in forward_steps])
    emission_counts = [
        np.bincount(observations, weights, model.emissions.shape[1])
        for weights in posteriors
    ]
    start_counts = forward_steps[0][0][:, chunk_index[order] == 0].sum(
        axis=1, keepdims=True
    )
    return np.hstack(
        [start_counts, transition_weights * model.transitions, emission_counts]
    )


def _shares(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _estimate_model(counts: np.ndarray, outcomes: np.ndarray) -> HiddenMarkovModel:
    """Estimate the model (the M-step), splitting one pseudocount per outcome across the states."""
    start_counts, transition_counts, emission_counts = np.split(
        counts, [1, 1 + len(counts)], axis=1
    )
    occupancy = _shares(emission_counts.sum(axis=1) + 1)
    smoothed = emission_counts + np.outer(occupancy, outcomes)
    return HiddenMarkovModel(
        _shares(start_counts[:, 0] + occupancy),
        _shares(transition_counts + occupancy),
        _shares(smoothed),
    )


def _hash_rare_words(words: Words, indices: np.ndarray) -> np.ndarray:
    starts = words.starts[indices]
    ends = words.ends[indices]
    suffix_hashes = hash_slices(
        words.data, np.maximum(starts, ends - SUFFIX_BYTES), ends
    )
    return (suffix_hashes % NUM_RARE_CLASSES).view(np.int64)


def _build_vocabulary(
    ws: Workspace, texts: DataFrame, frequent_words: int
) -> Vocabulary:
    def count_words(batch: pa.RecordBatch) -> Columns:
        words = split_words(pc.ascii_lower(batch["text"]))
        codes, unique_hashes = pd.factorize(words.hashes())
        example_indices = np.empty(len(unique_hashes), np.intp)
        example_indices[codes] = np.arange(len(codes))
        return dict(
            word=np.append(unique_hashes, np.uint64(0)),
            symbol=np.append(_hash_rare_words(words, example_indices), END_SYMBOL),
            count=np.append(np.bincount(codes), batch.num_rows),
        )

    partial_counts = map_text_batches(
        texts, count_words, "word long, symbol int, count long", limit=4 << 20
    )
    write_result = ws.write(
        partial_counts.groupBy("word", "symbol").agg(F.sum("count").alias("count"))
    )
    counts = write_result.rows
    is_word = F.col("symbol") != END_SYMBOL
    is_frequent = is_word & (
        F.col("count") > find_frequency_cutoff(counts, frequent_words)
    )
    frequent = counts.where(is_frequent).toArrow().sort_by("word")
    tokens = np.append(
        np.zeros(FIRST_WORD_SYMBOL, np.int64), frequent["count"].to_numpy()
    )
    outcomes = np.ones(len(tokens), np.int64)
    class_counts = (
        counts.where(~is_frequent)
        .groupBy("symbol")
        .agg(F.sum("count"), F.count_if(is_word))
    )
    for symbol, num_tokens, num_words in class_counts.collect():
        tokens[symbol], outcomes[symbol] = num_tokens, num_words + 1
    get_word_index = cache_per_worker(ws.spark, pd.Index, frequent["word"].to_numpy())
    return Vocabulary(
        counts.where(is_word), get_word_index, tokens, outcomes, write_result.count
    )


def _encode_texts(
    texts: DataFrame, get_word_index: Callable[[], pd.Index]
) -> DataFrame:
    """Encode each text as symbols, keeping the hashes of the rare words replaced by a class."""

    def encode(batch: pa.RecordBatch) -> Columns:
        words = split_words(pc.ascii_lower(batch["text"]))
        hashes = words.hashes().view(np.int64)
        symbols = get_word_index().get_indexer(hashes) + FIRST_WORD_SYMBOL
        rare_indices = np.flatnonzero(symbols < FIRST_WORD_SYMBOL)
        symbols[rare_indices] = _hash_rare_words(words, rare_indices)
        terminated = np.insert(symbols.astype(np.uint16), words.bounds[1:], END_SYMBOL)
        return {name: batch[name] for name in ("doc_id", "training", "draw")} | dict(
            symbols=to_binary_array(
                terminated, words.bounds + np.arange(len(words.bounds))
            ),
            rare=to_list_array(
                hashes[rare_indices], np.searchsorted(rare_indices, words.bounds)
            ),
        )

    schema = (
        "doc_id long, training boolean, draw long, symbols binary, rare array<long>"
    )
    return map_text_batches(
        texts.withColumn("draw", F.xxhash64("doc_id", "text")), encode, schema
    )


def _unpack_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_bytes(column)
    return data.view(np.uint16), bounds // 2


def _initialize_model(
    train_df: DataFrame, vocabulary: Vocabulary, num_states: int
) -> HiddenMarkovModel:
    """Favor self-transitions, and bias each state toward one seed text to break symmetry."""

    def count_symbols(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            symbols, bounds = _unpack_symbols(batch["symbols"])
            yield dict(
                counts=[
                    np.bincount(symbols[start:end]) for start, end in pairwise(bounds)
                ]
            )

    sort_keys = [F.octet_length("symbols") < 2 * SEED_TOKENS, "draw"]
    seed_ids = [
        row_id
        for (row_id,) in train_df.orderBy(*sort_keys)
        .select("row")
        .limit(num_states)
        .collect()
    ]
    seed_counts = map_batches(
        train_df.where(F.col("row").isin(seed_ids)), count_symbols, "counts array<long>"
    )
    emissions = np.tile(
        _shares(vocabulary.tokens + vocabulary.outcomes), (num_states, 1)
    )
    for state, (counts,) in enumerate(sorted(seed_counts.collect())):
        emissions[state, : len(counts)] += _shares(np.array(counts))
    transition_weights = (
        np.eye(num_states) * INITIAL_SELF_TRANSITION_ODDS + 1 / num_states
    )
    return HiddenMarkovModel(
        np.full(num_states, 1 / num_states),
        _shares(transition_weights),
        _shares(emissions),
    )


def _baum_welch_step(
    train_df: DataFrame, model: HiddenMarkovModel, outcomes: np.ndarray
) -> HiddenMarkovModel:
    """Accumulate expected counts per partition, sum them in Spark and re-estimate the model."""
    broadcast_model = train_df.sparkSession.sparkContext.broadcast(tuple(model))
    state_columns = [f"state_{state}" for state in range(len(model.start))]
    shape = (len(state_columns), 1 + len(state_columns) + len(outcomes))

    def accumulate_counts(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(shape)
        for batch in split_batches_by_size(batches, "symbols", limit=1 << 19):
            counts += expected_counts(
                HiddenMarkovModel(*broadcast_model.value),
                *_unpack_symbols(batch["symbols"]),
            )
        nonzero = np.flatnonzero(counts.any(axis=0))
        yield dict(zip(state_columns, counts[:, nonzero]), place=nonzero)

    schema = ", ".join(["place int", *(f"{state} double" for state in state_columns)])
    partial_counts = map_batches(train_df.select("symbols"), accumulate_counts, schema)
    totals = (
        partial_counts.groupBy("place")
        .agg(*(F.sum(s).alias(s) for s in state_columns))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts[:, totals["place"].to_numpy()] = [
        totals[state].to_numpy() for state in state_columns
    ]
    return _estimate_model(counts, outcomes)


def _score_symbols(
    encoded: DataFrame, model: HiddenMarkovModel, vocabulary: Vocabulary
) -> DataFrame:
    """Compute each text's score terms, except those that depend on rare-word counts."""
    tokens = vocabulary.tokens
    is_class = np.arange(len(vocabulary.tokens)) < NUM_RARE_CLASSES
    symbol_stats = dict(
        known=(tokens > 0) & ~is_class,
        log_counts=np.log10(tokens + 1) * ~is_class,
        log_class_sizes=np.log10(tokens + vocabulary.outcomes) * is_class,
    )
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        (tuple(model), symbol_stats)
    )

    def score(batches: Batches) -> Iterator[Columns]:
        parameters, lookup_tables = broadcast_model.value
        for batch in split_batches_by_size(batches, "symbols", limit=4 << 20):
            symbols, bounds = _unpack_symbols(batch["symbols"])
            yield (
                {name: batch[name] for name in ("row", "doc_id", "training")}
                | {
                    name: np.add.reduceat(v[symbols], bounds[:-1])
                    for name, v in lookup_tables.items()
                }
                | dict(n_tokens=np.diff(bounds))
                | dict(
                    likelihood=log10_likelihoods(
                        HiddenMarkovModel(*parameters), symbols, bounds
                    )
                )
            )

    schema = (
        "row long, doc_id long, training boolean, n_tokens long, known long, "
        "log_counts double, log_class_sizes double, likelihood double"
    )
    return map_batches(encoded.drop("rare"), score, schema)


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    states: int = NUM_STATES,
    iterations: int = NUM_ITERATIONS,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Train on the rows where ``training`` is true (all by default) and score every document.

    Tokens are the ASCII-lowercased words plus an end-of-text token. Returns one row per input row:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    and ``score``, the text's log10 probability. As a baseline, ``base_score`` is the log10
    probability under an add-one smoothed unigram model.

    A null or empty text has only the end-of-text token. Rows where ``training`` is null are held
    out, and with no training rows all outcomes are equally likely. Null ids are preserved,
    duplicate rows each count, empty input gives empty output, and other columns are used only to
    evaluate ``training``. Long texts are never truncated for training or scoring.
    """
    if FIRST_WORD_SYMBOL + frequent_words > 1 << 16:
        raise ValueError(
            f"at most {(1 << 16) - FIRST_WORD_SYMBOL} words can be symbols of their own"
        )
    is_training = (
        F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), is_training.alias("training"), text_or_empty()
    )
    with workspace(docs.sparkSession) as ws:
        vocabulary = _build_vocabulary(ws, texts.where("training"), frequent_words)
        tokenized = _encode_texts(texts, vocabulary.frequent)
        encoded = ws.table(tokenized.withColumn("row", F.monotonically_increasing_id()))

        train_df = encoded.where("training").select("row", "draw", "symbols")
        model = _initialize_model(train_df, vocabulary, states)
        for _ in range(iterations):
            model = _baum_welch_step(train_df, model, vocabulary.outcomes)

        rare_word_stats = (
            encoded.select("row", F.explode("rare").alias("word"))
            .join(vocabulary.counts, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare"),
            )
        )
        scores = _score_symbols(encoded, model, vocabulary).join(
            rare_word_stats, "row", "left"
        )
        train_tokens = int(vocabulary.tokens.sum())
        base_log_normalizer = F.col("n_tokens") * float(
            np.log10(train_tokens + vocabulary.distinct + 1)
        )
        return materialize(
            scores.fillna(0, ["rare_known", "rare"]).select(
                "doc_id",
                (~F.col("training")).alias("held_out"),
                "n_tokens",
                (F.col("known") + F.col("rare_known")).alias("n_known"),
                F.lit(train_tokens).cast("long").alias("train_tokens"),
                (F.col("log_counts") + F.col("rare") - base_log_normalizer).alias(
                    "base_score"
                ),
                (F.col("likelihood") + F.col("rare") - F.col("log_class_sizes")).alias(
                    "score"
                ),
            )
        )
