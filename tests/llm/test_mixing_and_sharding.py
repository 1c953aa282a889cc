"""Test source mix targets against hand-computed values, copy count sampling, and the Feistel shuffle."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, lit

from pulsekeep.llm.mixing import document_sizes, mix_sources, plan_mix, with_copy_counts
from pulsekeep.llm.sharding import permute_index, shuffle_into_shards, write_shards
from tests.builders import make_df
from tests.compare import rows_of
from tests.llm.corpora import EDGE_CASE_DOCS, make_documents_df

SIZES_SCHEMA = "ticket long, source string, size long"


@pytest.mark.parametrize(
    "weights, share, targets",
    [
        ((5, 2, 1), 1.0, {"B": 30, "a": 165, "b": 0, "é": 575, None: 230}),
        ({"a": 1, None: 3}, 0.5, {"B": 0, "a": 125, "b": 0, "é": 0, None: 375}),
        ((1,), 9.0, {"B": 30, "a": 165, "b": 0, "é": 1305, None: 1500}),
    ],
)
def test_excess_from_capped_sources_is_redistributed_by_weight(
    spark, weights, share, targets
):
    sizes_df = make_df(
        spark,
        [
            (1, "B", 10),
            (2, "a", 25),
            (2, "a", 30),
            (3, "b", 0),
            (4, "é", 435),
            (5, None, 500),
        ],
        SIZES_SCHEMA,
    )
    assert dict(
        rows_of(plan_mix(sizes_df, weights, share).select("source", "target"))
    ) == pytest.approx(targets)


@pytest.mark.usefixtures("as_if_large")
def test_mix_assigns_weights_and_approximates_targets_with_skewed_sources(spark):
    rows = [(n, "hot" if n % 3 == 0 else f"s{n % 100:03d}", 1) for n in range(30_000)]
    sizes_df = make_df(spark, rows, SIZES_SCHEMA)
    plan_df = plan_mix(sizes_df, (40, 2, 1, 1, 1, 1, 1, 1, 1, 1), share=1.2, seeds=[7])
    assert [row.weight for row in sorted(plan_df.collect())] == [
        40,
        2,
        *[1] * 8,
    ] * 10 + [40]
    sampled_pdf = with_copy_counts(sizes_df, plan_df).toPandas()
    assert (
        (sampled_pdf.copies - sampled_pdf.rate).abs() < 1
    ).all() and sampled_pdf.copies.max() == 3
    hot_pdf = sampled_pdf[sampled_pdf.source == "hot"]
    assert (
        hot_pdf.copies.sum() == pytest.approx(hot_pdf.target.iloc[0], rel=0.03)
        and hot_pdf.copies.nunique() == 2
    )


def test_small_source_uses_seed_with_lowest_sampling_error(spark):
    sizes_df = make_df(
        spark, [(n, "few", n * n) for n in range(1, 21)], SIZES_SCHEMA
    ).coalesce(1)
    plan_df = plan_mix(sizes_df, [1], share=0.4, seeds=range(5))
    samples = [
        with_copy_counts(
            sizes_df, plan_df.withColumn("seed", lit(seed).cast("long"))
        ).collect()
        for seed in range(5)
    ]
    errors = [
        abs(sum(row.size * row.copies for row in rows) - 0.4 * 2870) for rows in samples
    ]
    assert plan_df.first().seed == errors.index(min(errors)) and len(set(errors)) == 5


@pytest.mark.parametrize("doc_id", [None, 7])
def test_texts_with_same_id_are_sampled_independently(spark, doc_id):
    docs_df = make_documents_df(
        spark, [(doc_id, f"text {n}") for n in range(400)]
    ).coalesce(2)
    assert mix_sources(docs_df, [1], share=0.5).count() == pytest.approx(200, abs=5)


def test_mix_is_deterministic_and_replicates_edge_case_rows_unchanged(awkward):
    mixed_df = mix_sources(awkward, (5, 2, 1))
    assert mixed_df.columns == awkward.columns
    docs_df = awkward.select("doc_id", "text", "lang", "source").repartition(4)
    sampled_rows = with_copy_counts(
        docs_df, plan_mix(document_sizes(docs_df), (5, 2, 1))
    ).collect()
    assert Counter(row[:4] for row in rows_of(mixed_df)) == Counter(
        row[:4] for row in sampled_rows for _ in range(row.copies)
    )
    assert {row.copies for row in sampled_rows if row.source is None} == {3}
    assert {row.copies for row in sampled_rows if row.source == "empty"} == {0}


@pytest.mark.parametrize("total", [1, 2, 3, 5, 16, 17, 1025])
def test_feistel_cipher_permutes_range_of_any_size(spark, total):
    positions_df = spark.range(total).select(
        permute_index(col("id"), total, seed=total)
    )
    assert sorted(row[0] for row in positions_df.collect()) == list(range(total))


def test_different_seeds_produce_uncorrelated_permutations(spark):
    permutations_df = spark.range(5000).select(
        "id",
        *[permute_index(col("id"), 5000, seed).alias(f"s{seed}") for seed in (0, 1)],
    )
    correlations = permutations_df.toPandas().corr().abs()
    assert max(correlations.id.s0, correlations.id.s1, correlations.s0.s1) < 0.05


def test_edge_case_rows_are_sharded_evenly_regardless_of_partitioning(awkward, capsys):
    docs_df = awkward.withColumn("tags", create_map(lit("kind"), lit("unhashable")))
    sharded_dfs = [
        shuffle_into_shards(df, 4) for df in (docs_df, docs_df.repartition(5))
    ]
    first, second = (
        rows_of(df.select("position", "shard", "slot", "doc_id", "text", "`a.b`"))
        for df in sharded_dfs
    )
    assert sorted(first) == sorted(second)
    assert sorted(row[:3] for row in first) == [
        (n, n % 4, n // 4) for n in range(len(EDGE_CASE_DOCS))
    ]
    assert Counter(row[3:] for row in first) == Counter(
        (*row[:2], "extra") for row in EDGE_CASE_DOCS
    )
    sharded_dfs[0].explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        make_documents_df(spark, [(n, str(n)) for n in range(100)]),
        str(tmp_path / "shards"),
        3,
    )
    for shard, size in enumerate([34, 33, 33]):
        files = sorted(Path(tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(size))
