"""Test the plans and the pipeline on the sample, edge-case and empty corpora."""

import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

import corpus_pipeline
from pulsekeep.llm import plans
from pulsekeep.llm.__main__ import main
from pulsekeep.llm.corpus import read_table
from pulsekeep.runtime import materialize
from tests.compare import assert_same_rows, sorted_rows
from tests.llm.conftest import write_corpus
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    generate_toxic_text,
    generate_text,
    run_sql,
    with_conflicting_columns,
)

PER_DOCUMENT_PLANS = [
    plans.language_model_scores,
    plans.near_copy_groups,
    plans.language_predictions,
    plans.quality_scores,
    plans.toxicity_scores,
    plans.exact_copy_groups,
    plans.source_mix,
    plans.shard_places,
]
ALL_PLANS = [
    corpus_pipeline.run,
    *PER_DOCUMENT_PLANS,
    plans.nearest_vectors,
    plans.packed_pieces,
]
SQL_BY_PLAN = {
    plans.nearest_vectors: plans.NEAREST_VECTORS_SQL,
    plans.exact_copy_groups: plans.EXACT_COPY_GROUPS_SQL,
    plans.source_mix: plans.SOURCE_TARGETS_SQL,
}


@pytest.fixture(scope="module")
def folders(small_data, awkward_corpus, empty_corpus):
    return {"sample": small_data, "awkward": awkward_corpus, "empty": empty_corpus}


@pytest.fixture(scope="module")
def result(spark, folders):
    """Run every plan on every corpus concurrently, since a single plan leaves most cores idle."""

    def run_plan(plan, corpus):
        return plan(spark.newSession(), folders[corpus]).toArrow()

    pool = ThreadPoolExecutor(6)
    futures = {
        (plan, corpus): pool.submit(run_plan, plan, corpus)
        for plan in ALL_PLANS
        for corpus in folders
    }
    yield lambda plan, corpus="sample": futures[plan, corpus].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def held_out(result, small_data):
    """Provide a function that returns a plan's held-out rows joined to their documents and labels."""

    def get_held_out_rows(plan, folds, remainder):
        pdf = result(plan).to_pandas()
        assert list(pdf.held_out) == [
            zlib.crc32(str(doc_id).encode()) % folds == remainder
            for doc_id in pdf.doc_id
        ]
        for table in ("documents", "labels"):
            pdf = pdf.merge(
                pd.read_parquet(f"{small_data}/{table}.parquet"), "left", "doc_id"
            )
        return pdf[pdf.held_out]

    return get_held_out_rows


@pytest.mark.parametrize("plan", ALL_PLANS)
def test_empty_corpus_returns_no_rows(result, plan):
    assert result(plan, "empty").num_rows == 0
    assert result(plan, "empty").schema.types == result(plan).schema.types


@pytest.mark.parametrize("plan", PER_DOCUMENT_PLANS)
def test_plan_returns_one_row_per_edge_case_document(result, plan):
    actual = result(plan, "awkward")
    assert Counter(actual["doc_id"].to_pylist()) == Counter(
        row[0] for row in EDGE_CASE_DOCS
    )
    assert {name for name in actual.column_names if actual[name].null_count} <= {
        "doc_id",
        "keep_id",
        "component_id",
        "grown_shard",
    }


@pytest.mark.parametrize("corpus", ["sample", "awkward"])
@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(result, folders, plan, corpus):
    expected = run_sql(SQL_BY_PLAN[plan], folders[corpus])
    actual = result(plan, corpus).select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    assert_same_rows(sorted_rows(actual), sorted_rows(expected))


def test_language_id_accuracy_on_held_out_texts(held_out):
    pdf = held_out(plans.language_predictions, 4, 2)
    assert (pdf.lang_pred == pdf.lang).mean() >= 0.95


def test_class_model_outperforms_unigram_baseline_on_held_out_texts(held_out):
    pdf = held_out(plans.language_model_scores, 7, 2)
    assert pdf.score.sum() > pdf.base_score.sum()


@pytest.mark.parametrize(
    "plan, folds, remainder, label",
    [(plans.quality_scores, 4, 2, "quality"), (plans.toxicity_scores, 5, 0, "toxic")],
)
def test_classifier_accuracy_on_held_out_texts(held_out, plan, folds, remainder, label):
    pdf = held_out(plan, folds, remainder).dropna(subset=label)
    assert pdf.score.between(0, 1).all() and pdf.predicted.nunique() == 2
    assert (pdf.predicted == pdf[label]).mean() >= 0.9


def test_fingerprint_and_checksum_columns(result):
    fingerprints = dict(
        zip(
            *result(plans.near_copy_groups, "awkward")
            .select([0, 1])
            .to_pydict()
            .values()
        )
    )
    assert fingerprints[6] == "0" * 16 and all(
        re.fullmatch("[0-9a-f]{16}", fp) for fp in fingerprints.values()
    )
    contents = [(row[1] or "").encode() for row in EDGE_CASE_DOCS]
    records = result(plans.shard_places, "awkward").select(["size", "text_crc32"])
    assert sorted_rows(records) == sorted_rows(
        [(len(content) + 16, zlib.crc32(content)) for content in contents]
    )
    pieces = result(plans.packed_pieces, "awkward").select(
        ["doc_id", "piece", "start", "length", "ids_crc32"]
    )
    assert (6, 0, 0, 1, zlib.crc32(bytes(4))) in sorted_rows(pieces)


def test_pipeline_packs_every_copy_of_retained_edge_case_documents(result):
    copy_counts = Counter(
        row["doc_id"]
        for row in result(corpus_pipeline.run, "awkward").to_pylist()
        if row["piece"] == 0
    )
    assert copy_counts[10] == copy_counts[11] == 3 and not {1, 6, 7, 8} & set(
        copy_counts
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = {
        n: generate_text(n) if n % 5 else generate_toxic_text(n) for n in range(200)
    }
    texts |= {
        201: generate_text(1).upper(),
        202: generate_text(202, 3000),
        203: f"{generate_text(202, 3000)} kalo",
    }
    rows = [(n, text, "aa", "rare" if n < 20 else "usual") for n, text in texts.items()]
    corpus_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[(n, 1, int(n % 5 == 0)) for n in range(0, 200, 2)],
    )

    docs_df, id_counts = with_conflicting_columns(
        read_table(spark, corpus_dir, "documents")
    ), [Counter(list(texts))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, corpus_dir)
        )
        assert docs_df.dtypes == input_dtypes
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    assert [
        set(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ] == [set(range(0, 200, 5)), {1}, {203}]
    assert {id_counts[4][n] for n in id_counts[3] if n < 20} == {3} and set(
        id_counts[4]
    ) < set(id_counts[3])

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert (
        Counter(row.doc_id for row in pieces_df.where("piece = 0").collect())
        == id_counts[4]
    )


def test_cli_writes_plan_output(spark, awkward_corpus, tmp_path):
    main(
        ["shard_places", "--data", awkward_corpus, "--output", str(tmp_path / "places")]
    )
    assert spark.read.parquet(str(tmp_path / "places")).count() == len(EDGE_CASE_DOCS)
