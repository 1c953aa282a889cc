"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the corpus directory. Every stage except the last returns rows of ``docs`` with all columns unchanged,
including arbitrary extra columns; the last stage ignores extra columns.

In every stage, empty input produces empty output, null text is treated as empty, and long text is not
truncated. Rows with a null id, language or source are processed normally, but deduplication keeps a
null-id row only if all ids in its duplicate group are null. Identical rows count as duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from pulsekeep.llm import plans
from pulsekeep.llm.corpus import read_documents, read_table
from pulsekeep.llm.exact_dedup import drop_exact_duplicates
from pulsekeep.llm.mixing import mix_sources
from pulsekeep.llm.near_dedup import drop_near_duplicates
from pulsekeep.llm.packing import tokenize_and_chunk, pack_pieces
from pulsekeep.llm.tokens import tokenizer_file
from pulsekeep.llm.toxicity import drop_toxic, estimate_toxic_prior, train_toxicity
from pulsekeep.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the positive examples in ``labels``.

    Predictions depend only on the text, so duplicate rows get the same result. With no positives, all rows are kept.
    """
    labels = read_table(spark, sf_dir, "labels")
    return drop_toxic(
        docs,
        train_toxicity(
            docs, labels.filter(col("toxic") == 1), prior=estimate_toxic_prior(labels)
        ),
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep one row with the largest id per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint. Keep one row with the smallest id per cluster."""
    return drop_near_duplicates(docs, plans.SHINGLE_WORDS, plans.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Upsampled rows keep their ``doc_id``."""
    return mix_sources(
        docs, plans.SOURCE_WEIGHTS, share=1.0, max_rate=plans.MAX_REPEATS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack ``docs``, including duplicates. Return one row per chunk with its token ``ids`` and position."""
    chunks = tokenize_and_chunk(
        docs, tokenizer_file(plans.PACKING_TOKENIZER), plans.SEQUENCE_TOKENS
    )
    return pack_pieces(chunks, plans.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
