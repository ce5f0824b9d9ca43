"""Tests for the corpus pipeline, stage by stage on synthetic cases and end to end."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

import corpus_pipeline
from cagewatch.sources.tables import inline_table
from cagewatch.workspace import scratch_table
from tests.llm.corpus import (
    documents,
    lines,
    edge_case_rows,
    with_clashing_columns,
    words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    clean_texts = {doc_id: "\n".join(lines(rng, 4)) for doc_id in range(100, 170)}
    passage = lines(rng, 30)
    long_line = words(rng, 600)
    # Synthetic low-quality and duplicate documents.
    injected_texts = {
        200: words(rng, 40).replace(" ", "### "),
        201: " ".join(f"({n}+{n})=?" for n in range(30)),
        202: "\n".join(passage),
        203: "\n".join([*lines(rng, 3), *passage]),
        204: clean_texts[100],
        205: long_line,
        206: long_line + " end",
    }
    rows = [
        (*row, "xx") for row in (clean_texts | injected_texts).items()
    ] + edge_case_rows()
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = inline_table(
        spark,
        [{"doc_id": doc_id, "quality": 1} for doc_id in clean_texts],
        LABEL_SCHEMA,
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    input_dtypes = docs_df.dtypes
    remaining_ids = {row[0] for row in rows}
    dropped_ids = []
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = scratch_table(
            stage(spark, with_clashing_columns(docs_df), str(tmp_path))
        )
        outputs.append(docs_df.collect())
        dropped_ids.append(remaining_ids - {row.doc_id for row in outputs[-1]})
        remaining_ids -= dropped_ids[-1]
    assert dropped_ids == [{1, 2, 3, -7, 200}, {201}, {204}, {206}, set()]

    texts = {row.doc_id: row.text for row in outputs[3]}
    assert clean_texts.items() <= texts.items()
    assert passage[15] in texts[202] and passage[15] not in texts[203]
    assert all(row.n_chars == len(row.text) for row in outputs[3])
    assert [row.doc_id for row in outputs[4]].count(5) == 1


def test_repeated_passage_is_deduplicated_before_packing(spark, tmp_path):
    rng = Random(2)
    # A synthetic document with near duplicates (odd IDs) and exact duplicates (even IDs).
    original = [words(rng, 26) + "." for _ in range(30)]
    texts = {doc_id: original.copy() for doc_id in range(100)}
    for doc_id in range(1, 100, 2):
        texts[doc_id][rng.randrange(30)] = words(rng, 26) + "."
    rows = [(doc_id, "\n".join(text), "xx") for doc_id, text in texts.items()]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = inline_table(
        spark, [{"doc_id": doc_id, "quality": 1} for doc_id in texts], LABEL_SCHEMA
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    docs_df, stage_inputs = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        stage_inputs[name] = {
            row.doc_id: row.text.split("\n") for row in docs_df.collect()
        }
        docs_df = scratch_table(stage(spark, docs_df, str(tmp_path)))
    assert stage_inputs["line_dedup"] == texts

    packing_input = stage_inputs["best_fit_packing"]
    line_pair_counts = Counter(
        pair for text in packing_input.values() for pair in pairwise(text)
    )
    assert {line_pair_counts[pair] for pair in pairwise(original)} == {1}
    assert {doc_id for doc_id in packing_input if doc_id % 2 == 0} == {0}
    assert {row.doc_id for row in docs_df.collect()} == set(packing_input)


def test_empty_corpus_returns_empty_packing_plan(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    inline_table(spark, [], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    plan_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        plan_df.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    assert plan_df.collect() == []
