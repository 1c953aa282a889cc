"""Fixtures for edge-case and empty corpora, as DataFrames and as directories of Parquet tables."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.builders import make_arrow_table
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    COLUMNS,
    make_documents_df,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": COLUMNS,
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
}


def write_corpus(output_dir, **tables):
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), StructType.fromDDL(ddl)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture
def awkward(spark):
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCS)).coalesce(
        3
    )


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (3, 1, 1),
        (6, 0, 1),
        (9, 0, None),
        (10, None, 0),
        (None, 0, 1),
        (404, 0, 1),
    ]
    vectors = [
        [0.5, -1.0],
        [0.5, -1.0],
        [0.0, 0.0],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [-1e-9, 9.0],
    ]
    embeddings = [(50 * i, vector) for i, vector in enumerate(vectors)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=EDGE_CASE_DOCS,
        labels=labels,
        embeddings=embeddings,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"))
