"""Test the corpus pipeline on synthetic data and the queries on the sample tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from closebook.llm import queries
from closebook.sql_files import load_sql
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    make_random_text,
    replace_random_words,
    make_toxic_text,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    count_rows,
    run_sql,
    get_sample_dir,
)

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_input_tables(folder, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    passage = make_random_text(200, 55)
    item = make_random_text(201, 30)
    texts = {seed: make_random_text(seed, 200) for seed in range(60)}
    texts |= {
        None: make_random_text(60, 200),
        61: make_random_text(61, 20_000),
        62: f"{make_random_text(62, 150)}\n{passage}",
    }
    # Synthetic low-quality, duplicate, contaminated and toxic documents.
    texts |= {
        70: "ka " * 200,
        71: None,
        72: texts[1],
        73: replace_random_words(texts[2], 1, 1),
    }
    texts |= {
        74: f"{passage}\n{make_random_text(74, 150)}",
        75: passage,
        76: f"{make_random_text(76, 150)} {item}",
    }
    toxic_ids = range(80, 100)
    texts |= {seed: make_toxic_text(seed) for seed in toxic_ids}
    rows = [
        (doc_id, text, "xx", None, len(text or "")) for doc_id, text in texts.items()
    ]
    labels = [(seed, 1, 0) for seed in range(60)] + [
        (seed, 1, 1) for seed in toxic_ids[2:]
    ]
    data_dir = write_input_tables(
        tmp_path, documents=[*rows, rows[3]], labels=labels, benchmark=[(1, item)]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs_df = docs_df.withColumns(
        {name: F.lit("extra") for name in [*COLLIDING_COLUMN_NAMES, "kept", "n_words"]}
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    expected_ids = Counter([*texts, 3])
    schema = docs_df.dtypes
    dropped_ids_by_stage = [[70, 71, *toxic_ids], [72, 73, 3], [75], [76]]
    for (name, stage), dropped_ids in zip(
        filter_stages, dropped_ids_by_stage, strict=True
    ):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df, expected_ids = spark.read.parquet(
            f"{data_dir}/{name}"
        ), expected_ids - Counter(dropped_ids)
        assert docs_df.dtypes == schema
        assert Counter(row.doc_id for row in docs_df.collect()) == expected_ids
    for row in docs_df.collect():
        assert row.text == (
            make_random_text(74, 150) if row.doc_id == 74 else texts[row.doc_id]
        )
        assert row.n_chars == len(row.text)
    assert {row.doc_id for row in pack(spark, docs_df, data_dir).collect()} == set(
        expected_ids
    )
    content_cols = ["doc_id", "piece", "ids"]
    end_to_end_df = corpus_pipeline.run(spark, data_dir)
    assert count_rows(end_to_end_df, *content_cols) == count_rows(
        pack(spark, docs_df, data_dir), *content_cols
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_input_tables(tmp_path), output=str(tmp_path / "packed")
    )
    assert packed_df.collect() == []
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]


@pytest.mark.parametrize(
    "query", [queries.repeated_words, queries.near_duplicate_components]
)
def test_query_matches_reference_sql(spark, query):
    data_dir = get_sample_dir("sf0.01")
    assert_same_rows(
        query(spark, data_dir), run_sql(load_sql(query.__name__), data_dir)
    )
