"""A class-based bigram language model: P(word | previous) = P(class | previous class) * P(word | class).

Each text is tokenized into ASCII-lowercased words followed by one end token. Exchange clustering
(:mod:`pulsekeep.llm.exchange`) assigns each training word a class based on its bigrams. An out-of-vocabulary
(OOV) word has no bigrams, so it gets the most common class among the training words in its suffix bucket.

The exact count and class of every word are stored in a vocabulary table that grows with the corpus. A bounded
subset, the common words, is shipped to every task. All other words are looked up with a join.

See Brown, Della Pietra, deSouza, Lai and Mercer, "Class-based n-gram models of natural language", 1992.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sha2,
    struct,
    when,
    xxhash64,
)

from pulsekeep.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    expand_counts,
    list_lengths,
    lookup_indices,
)
from pulsekeep.llm.exchange import BOUNDARY, Clustering, Layout, cluster
from pulsekeep.llm.frames import (
    MAX_LANES,
    arrow_schema,
    map_texts,
    with_row_number,
    rebatch_by_text_size,
    select_texts,
)
from pulsekeep.llm.packets import map_to_packets, pack, split_keys, unpack
from pulsekeep.llm.words import EncodedWords, suffix_buckets, split_words
from pulsekeep.operators.busy_keys import lookup_join
from pulsekeep.runtime import materialize

# Size limits for the common words shipped to every task. Other words are still counted and clustered.
MAX_COMMON_WORDS = 1 << 18
MAX_COMMON_BYTES = 64
# Histogram bins per doubling of the word count, used to choose the frequency threshold for common words.
LEVELS_PER_DOUBLING = 8
# Placeholder for the class of a rare word until the vocabulary join resolves it.
PENDING = -1
# Force a sort-merge join. Spark estimates the size of exploded lists from their files, which may use less than a
# byte per word, so without a hint it would collect many millions of rows on the driver to broadcast them.
LIST_JOIN = "merge"

_SCORE_COLUMNS = (
    "doc_id long, n_tokens long, known long, step_logs double, count_logs double"
)


class Lexicon(NamedTuple):
    """The common words, most frequent first. They get the first clustering item ids after the boundary token."""

    words: pa.Array
    counts: np.ndarray


class ClassModel(NamedTuple):
    """A trained model: each ``word``'s ``count`` and ``class``, the class sizes, and each suffix bucket's class."""

    vocabulary: DataFrame
    lexicon: Lexicon
    clustering: Clustering
    class_words: np.ndarray
    ending_classes: np.ndarray

    def log_steps(self) -> np.ndarray:
        """Return token log10 probabilities by previous and current class, excluding the (count + 1) factor.

        Transitions and emissions both use add-one smoothing. Each word class reserves mass for one OOV word.
        """
        transitions = self.clustering.transitions
        emission_totals = transitions.sum(axis=0) + self.class_words + 1
        return np.log10(
            (transitions + 1)
            / (transitions + 1).sum(axis=1, keepdims=True)
            / emission_totals
        )


def train_class_model(
    docs: DataFrame, classes: int = 64, endings: int = 1024, rounds: int = 5
) -> ClassModel:
    """Count all words and bigrams, then cluster the full vocabulary in at most ``rounds`` exchange iterations.

    ``endings`` is the number of suffix buckets used to classify OOV words. A null or empty text contributes
    only the end token. Duplicate rows are counted separately.
    """
    texts = select_texts(docs)
    counts_df = map_texts(texts, _count_words, "word string, count long")
    counts_df = materialize(
        counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    lexicon = Lexicon(*_select_common_words(counts_df))
    vocab_size, num_tokens = counts_df.agg(count("*"), F.sum("count")).first()
    layout = Layout(1 + vocab_size, 1 + len(lexicon.words), num_tokens or 0, classes)

    word_ids_df = _assign_word_ids(counts_df, lexicon, endings)
    clustering = cluster(
        _build_bigram_links(texts, word_ids_df, lexicon, layout), layout, rounds
    )
    vocab_df = materialize(
        word_ids_df.join(clustering.classes.hint(LIST_JOIN), "item").drop("item")
    )

    histogram = vocab_df.groupBy("ending", "class").count().toArrow()
    suffix_counts = np.zeros((endings, classes + 1))
    suffix_counts[histogram["ending"].to_numpy(), histogram["class"].to_numpy()] = (
        histogram["count"].to_numpy()
    )
    class_sizes = suffix_counts.sum(axis=0)
    suffix_counts[~suffix_counts.any(axis=1)] = class_sizes
    suffix_counts[:, BOUNDARY] = -1
    return ClassModel(
        vocab_df.drop("ending"),
        lexicon,
        clustering,
        class_sizes,
        suffix_counts.argmax(axis=1),
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return the log10 probability (``score``) and ``perplexity`` of each row of ``docs``.

    The output also includes ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    and ``base_score``, the log10 probability under a unigram model with add-one smoothing.

    A null or empty text is scored as just the end token, and long texts are not truncated. Ids are passed
    through, so they may be duplicated or null. Empty input returns no rows, and a model trained on no text
    treats all classes as equally likely. Other columns are ignored.
    """
    transitions = model.clustering.transitions
    train_tokens = int(transitions.sum())
    end_count = int(transitions[BOUNDARY].sum())
    distinct_tokens = int(model.class_words.sum()) + (end_count > 0)

    partial_df = materialize(
        _score_common_words(docs, model, end_count).withColumn(
            "id", monotonically_increasing_id()
        )
    )
    scored_df = _score_rare_words(
        _join_vocabulary(partial_df, model.vocabulary, "class", "count"),
        model.log_steps(),
    )

    count_logs = col("count_logs")
    score = count_logs + col("step_logs")
    return scored_df.select(
        "doc_id",
        "n_tokens",
        col("known").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            count_logs
            - col("n_tokens") * math.log10(train_tokens + distinct_tokens + 1)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _count_words(batch: pa.RecordBatch) -> list:
    words = split_words(pc.ascii_lower(batch["text"]))
    return [words.distinct, np.bincount(words.codes, minlength=len(words.distinct))]


def _select_common_words(counts_df: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the common words and their counts, using the lowest threshold that keeps at most ``MAX_COMMON_WORDS``."""
    short_df = counts_df.filter(octet_length("word") <= MAX_COMMON_BYTES)
    bins_df = short_df.groupBy(floor(log2("count") * LEVELS_PER_DOUBLING)).agg(
        F.min("count"), count("*")
    )
    is_common = lit(False)
    remaining = MAX_COMMON_WORDS
    for _, min_count, num_words in sorted(bins_df.collect(), reverse=True):
        if (remaining := remaining - num_words) >= 0:
            is_common = col("count") >= min_count
    common_words = (
        short_df.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return common_words["word"].combine_chunks(), common_words["count"].to_numpy()


def _bigrams(words: EncodedWords, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's previous and current label, given one per distinct word. ``BOUNDARY`` pads each text."""
    tokens = np.insert(labels.take(words.codes), words.bounds, BOUNDARY)
    return tokens[:-1], tokens[1:]


def _assign_word_ids(counts_df: DataFrame, lexicon: Lexicon, endings: int) -> DataFrame:
    """Return each ``word``, its ``count``, its ``ending`` and a consecutive ``item`` id from 1, common words first."""

    def add_suffix_and_rank(batch: pa.RecordBatch) -> list:
        words = batch["text"]
        return [
            words,
            batch["count"],
            suffix_buckets(words, endings),
            lookup_indices(words, lexicon.words),
        ]

    schema_ddl = "word string, count long, ending long, rank long"
    words = materialize(
        map_texts(
            counts_df.withColumnRenamed("word", "text"), add_suffix_and_rank, schema_ddl
        )
    )
    common_df = words.filter(col("rank") >= 0).withColumn("item", col("rank") + 1)
    rare_df = with_row_number(
        words.filter(col("rank") < 0).withColumn(
            "lane", pmod(xxhash64("word"), MAX_LANES)
        ),
        "word",
    )
    rare_df = rare_df.withColumn("item", col("number") + 1 + len(lexicon.words)).select(
        *common_df.columns
    )
    return materialize(common_df.union(rare_df).drop("rank"))


def _join_vocabulary(df: DataFrame, vocab_df: DataFrame, *columns: str) -> DataFrame:
    """Replace each ``id``'s ``words`` with ``entries``: the position (``place``) and ``columns`` of each known word."""
    tokens_df = df.select("id", posexplode("words").alias("place", "word"))
    # Hash long words to keep the join keys small.
    hashed_key = when(
        octet_length("word") > MAX_COMMON_BYTES, concat(lit(" "), sha2("word", 256))
    )
    tokens_df, vocab_df = (
        side.withColumn("word", coalesce(hashed_key, "word"))
        for side in (tokens_df, vocab_df)
    )
    lookup_df = vocab_df.select("word", *columns)
    matched_df = lookup_join(
        tokens_df,
        lookup_df,
        ["word"],
        spread_by=xxhash64("id", "place"),
        strategy=LIST_JOIN,
    )
    entries_df = matched_df.groupBy("id").agg(
        collect_list(struct("place", *columns)).alias("entries")
    )
    return df.drop("words").join(entries_df, "id", "left")


def _build_bigram_links(
    texts: DataFrame, word_ids_df: DataFrame, lexicon: Lexicon, layout: Layout
) -> DataFrame:
    """Build the clustering links for all bigrams. Only bigrams containing a rare word need the vocabulary join."""

    def count_bigrams(batch: pa.RecordBatch) -> list:
        words = split_words(pc.ascii_lower(batch["text"]))
        labels = 1 + lookup_indices(words.distinct, lexicon.words).astype(np.int64)
        rare_idx = np.flatnonzero(labels == 0)
        labels[rare_idx], width = layout.common + np.arange(
            len(rare_idx)
        ), layout.common + len(rare_idx)
        first, second = _bigrams(words, labels)
        keys = first * width + second
        is_common = (first < layout.common) & (second < layout.common)
        packed = (
            [pack(*np.unique(keys[mask], return_counts=True))]
            for mask in (is_common, ~is_common)
        )
        return [
            to_list_array(words.distinct.take(rare_idx), [len(rare_idx)]),
            [width],
            *packed,
        ]

    def build_common_links(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for width, packed in zip(batch["width"].to_pylist(), batch["common"]):
            keys, counts = unpack(packed.as_py())
            yield from layout.links(*split_keys(keys, width), counts)

    def build_rare_links(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for width, packed, entries in zip(
            batch["width"].to_pylist(), batch["packed"], batch["entries"]
        ):
            if entries.is_valid:
                positions, word_ids = (
                    column.to_numpy() for column in entries.values.flatten()
                )
                label_to_id, (keys, counts) = np.arange(width), unpack(packed.as_py())
                label_to_id[layout.common + positions] = word_ids
                yield from layout.links(
                    *map(label_to_id.take, split_keys(keys, width)), counts
                )

    counts_df = map_texts(
        texts,
        count_bigrams,
        "words array<string>, width long, common binary, packed binary",
    )
    counts_df = materialize(counts_df.withColumn("id", monotonically_increasing_id()))
    rare_df = _join_vocabulary(counts_df.drop("common"), word_ids_df, "item")
    return map_to_packets(
        counts_df.select("width", "common"), build_common_links
    ).union(map_to_packets(rare_df, build_rare_links))


def _score_common_words(
    docs: DataFrame, model: ClassModel, end_count: int
) -> DataFrame:
    """Compute each text's partial score from the common words, and list its rare ``words`` in order.

    Each rare word comes with its adjacent classes (``before``, ``after``) and its OOV fallback class (``unseen``).
    """
    lexicon = model.lexicon
    suffix_classes = model.ending_classes
    class_by_rank = np.append(model.clustering.common_classes[BOUNDARY + 1 :], PENDING)
    # Pad with a row and column of zeros so that transitions from or to PENDING contribute nothing.
    count_by_rank = np.append(lexicon.counts, 0)
    log_steps = np.pad(model.log_steps(), (0, 1))

    def score_batch(batch: pa.RecordBatch) -> list:
        words = split_words(pc.ascii_lower(batch["text"]))
        ranks = lookup_indices(words.distinct, lexicon.words)
        prev_cls, curr_cls = _bigrams(words, class_by_rank[ranks])
        step_logs = np.add.reduceat(
            log_steps[prev_cls, curr_cls], words.bounds[:-1] + np.arange(len(batch))
        )
        count_logs = words.totals(
            np.log10(count_by_rank[ranks] + 1).take(words.codes)
        ) + math.log10(end_count + 1)

        rare_idx = np.flatnonzero((ranks < 0).take(words.codes))
        pending_idx = np.flatnonzero(curr_cls == PENDING)
        rare_words = words.distinct.take(words.codes[rare_idx])
        oov_cls = suffix_classes[suffix_buckets(rare_words, len(suffix_classes))]
        num_rare = np.diff(np.searchsorted(rare_idx, words.bounds))
        lists = [
            to_list_array(values, num_rare)
            for values in (
                rare_words,
                prev_cls[pending_idx],
                curr_cls[pending_idx + 1],
                oov_cls,
            )
        ]
        return [
            batch["doc_id"],
            words.lengths + 1,
            words.lengths - num_rare + (end_count > 0),
            step_logs,
            count_logs,
            *lists,
        ]

    list_columns = (
        "words array<string>, before array<int>, after array<int>, unseen array<int>"
    )
    return map_texts(
        select_texts(docs), score_batch, f"{_SCORE_COLUMNS}, {list_columns}"
    )


def _score_rare_words(partial_df: DataFrame, log_steps: np.ndarray) -> DataFrame:
    """Add the rare-word terms to the scores from :func:`_score_common_words`, using the vocabulary ``entries``."""
    schema = arrow_schema(_SCORE_COLUMNS)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            num_rare = list_lengths(batch["unseen"])
            num_known = list_lengths(batch["entries"])
            prev_cls, next_cls, curr_cls = (
                np.array(batch[name].flatten())
                for name in ("before", "after", "unseen")
            )
            positions, classes, counts = (
                column.to_numpy() for column in batch["entries"].flatten().flatten()
            )
            row_idx = expand_counts(num_known)[0]
            curr_cls[sizes_to_offsets(num_rare)[row_idx] + positions] = classes
            # A transition between two rare words is counted once, at the second word.
            log_probs = log_steps[
                np.where(prev_cls == PENDING, np.roll(curr_cls, 1), prev_cls), curr_cls
            ]
            log_probs += np.where(next_cls == PENDING, 0, log_steps[curr_cls, next_cls])
            step_logs = batch["step_logs"].to_numpy() + np.bincount(
                expand_counts(num_rare)[0], log_probs, len(batch)
            )
            count_logs = batch["count_logs"].to_numpy() + np.bincount(
                row_idx, np.log10(counts + 1), len(batch)
            )
            totals = batch["known"].to_numpy() + num_known, step_logs, count_logs
            yield pa.record_batch(
                [batch["doc_id"], batch["n_tokens"], *totals], schema=schema
            )

    return partial_df.mapInArrow(score_batches, _SCORE_COLUMNS)
