"""Corpus operators with their production settings, each exposed as a function of ``(spark, data_dir)``.

Where a result can be expressed in SQL, a DuckDB reference query follows the plan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, octet_length

from pulsekeep.llm import class_lm, mixing, packing, quality, toxicity, vector_search
from pulsekeep.llm.corpus import is_held_out, read_documents, read_table
from pulsekeep.llm.exact_dedup import find_exact_duplicates
from pulsekeep.llm.language_id import identify_languages, train_languages
from pulsekeep.llm.lattice import Vocabulary
from pulsekeep.llm.near_dedup import find_near_duplicates
from pulsekeep.llm.sharding import shuffle_into_shards
from pulsekeep.llm.tokens import tokenizer_file

LANGUAGE_PIECES = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SOURCE_WEIGHTS, MAX_REPEATS = (5, 2, 1), 3
SHARDS = 40
# Storage overhead per record, excluding its text.
RECORD_BYTES = 16


def language_predictions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, training on the 3/4 of documents that are not ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(4, 2)
    vocabulary = Vocabulary.from_ranks(tokenizer_file(LANGUAGE_PIECES, tokenizer_dir))
    predictions = identify_languages(
        docs, train_languages(docs.filter(~held_out), vocabulary)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    vectors = vector_search.quantise(
        read_table(spark, data_dir, "embeddings"), scale=1024
    )
    return vector_search.search(
        vector_search.build_index(vectors),
        vectors.filter(col("vec_id") % 100 == 0),
        k=10,
    )


NEAREST_VECTORS_SQL = """
WITH usable AS (
    FROM embeddings
    WHERE len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))
), components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM usable
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, sum(q.value * v.value)::BIGINT AS score
    FROM components q JOIN components v ON q.place = v.place AND q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a class-based LM trained on the 6/7 that are not ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(7, 2)
    scored = class_lm.score_texts(
        docs, class_lm.train_class_model(docs.filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's quality, training on the 3/4 of labels that are not ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(4, 2)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    ranked = quality.rank_texts(
        docs, quality.train_ranker(docs, quality.preferences_from_labels(labels))
    )
    scored = quality.classify_by_quantile(
        ranked, quality.find_best_quantile(ranked, labels), pass_mark=0.7
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the largest id as the one to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_COPY_GROUPS_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_and_chunk(
        read_documents(spark, data_dir), tokenizer_path, SEQUENCE_TOKENS, end_id=0
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with the size and target of its source."""
    sizes = mixing.document_sizes(read_documents(spark, data_dir))
    sampled = mixing.with_copy_counts(
        sizes, mixing.plan_mix(sizes, SOURCE_WEIGHTS, share=1.0, max_rate=MAX_REPEATS)
    )
    sampled_words = col("size") * col("copies")
    return sampled.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


# Covers the source mix except for sampling. Sources reach their cap in order of size / weight, so the
# final allocation per unit of weight is the maximum over all prefixes of sources treated as capped.
SOURCE_TARGETS_SQL = r"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
           / (sum(weight) OVER () - (sum(weight) OVER so_far - weight)) AS level
    FROM sources
    WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity, training on the 4/5 of documents that are not ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(5, 0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    positives = labels.filter(col("toxic") == 1)
    model = toxicity.train_toxicity(
        docs.filter(~held_out), positives, prior=toxicity.estimate_toxic_prior(labels)
    )
    scored = toxicity.score_toxicity(docs, model, threshold=0.5)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by row count, so ``grown_shard`` is always null."""
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + RECORD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return shuffle_into_shards(records, SHARDS).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard")
    )
