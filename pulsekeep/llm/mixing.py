"""Mix sources to target weights by upsampling some and downsampling others.

Each source gets a sampling *rate*. A document appears ``floor(rate)`` times, plus once more with probability
equal to the rate's fractional part, determined by a hash of its id, its text and a seed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    sha2,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pulsekeep.llm.frames import (
    row_key,
    row_salt,
    deterministic_uniform,
    unwrap_rows,
    wrap_rows,
)
from pulsekeep.llm.words import WORD_PATTERN
from pulsekeep.operators.busy_keys import lookup_join
from pulsekeep.operators.ordered import build_ordered_window
from pulsekeep.runtime import materialize

Weights = Mapping[str | None, float] | Sequence[float]

SEEDS = range(16)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_rate: int = 3,
    seeds: Sequence[int] = SEEDS,
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged as many times as :func:`with_copy_counts` specifies.

    See :func:`plan_mix` for the arguments. A null source is treated like any other. Null or empty texts
    have size 0 but are still sampled at their source's rate. Duplicate rows are each counted and
    replicated. Empty input gives empty output. Other columns may have any names.
    """
    plan = plan_mix(document_sizes(docs), weights, share, max_rate, seeds)
    with_counts = with_copy_counts(
        wrap_rows(docs, ticket=_sampling_hash(), source=col("source")), plan
    )
    return unwrap_rows(
        with_counts.select("row", explode(array_repeat(lit(0), "copies")))
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, total word count (``size``) and sampling hash (``ticket``)."""
    word_count = coalesce(
        regexp_count(col("text").cast("string"), lit(WORD_PATTERN)), lit(0)
    )
    size = word_count.cast("long").alias("size")
    sampling_hash = _sampling_hash().alias("ticket")
    return materialize(
        docs.select("doc_id", col("source").cast("string"), size, sampling_hash)
    )


def plan_mix(
    sizes: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_rate: int = 3,
    seeds: Sequence[int] = SEEDS,
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``weight``, ``target`` size, ``rate`` and ``seed``.

    A budget of ``share`` times the corpus size is allocated by weight. Each target is capped at ``max_rate``
    times its source's size, and the excess is redistributed to the other sources by weight.

    ``weights`` is either a mapping, where unlisted sources get weight 0, or a list that is cycled over
    the sources in code point order, nulls last. Sources stay in a DataFrame, so their number is unbounded.

    Sampling variance alone can make a small source miss its target by half. Each source therefore uses the
    seed in ``seeds`` that gets closest to its target, the lowest on a tie. Pass one seed to skip this search.
    """
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(_with_weights(sources, weights))
    size = col("source_size")
    uncapped_target = col("weight") * _size_per_weight(sources, share, max_rate)
    target = least(uncapped_target, size * float(max_rate))
    rates = sources.withColumns(
        {"target": target, "rate": coalesce(try_divide(target, size), lit(0.0))}
    )

    def sampling_error(seed: Column) -> Column:
        return struct(
            F.abs(F.sum(col("size") * _sample_copy_count(seed)) - col("target")),
            seed.alias("seed"),
        )

    best_seed = array_min(
        array(*[sampling_error(lit(seed).cast("long")) for seed in seeds])
    )["seed"]
    return materialize(
        _join_sources(sizes, rates).groupBy(*rates.columns).agg(best_seed.alias("seed"))
    )


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row to the plan on ``source`` and add its number of ``copies``.

    Accepts documents or the output of :func:`document_sizes`. The count depends only on the plan and a hash of
    id and text (``ticket``), so reruns and duplicate rows get the same result, while different texts are sampled
    independently even if their ids are equal or null. Sources missing from the plan get zero copies. Existing
    columns with the same names as the added ones are replaced.
    """
    hashed_docs = (
        docs.withColumn("ticket", _sampling_hash()) if "text" in docs.columns else docs
    )
    return _join_sources(hashed_docs, plan).withColumn(
        "copies", coalesce(_sample_copy_count(col("seed")), lit(0))
    )


def _sampling_hash() -> Column:
    return xxhash64(row_key())


def _sample_copy_count(seed: Column) -> Column:
    base_copies = floor("rate")
    has_extra = deterministic_uniform(seed, "ticket") < col("rate") - base_copies
    return (base_copies + has_extra.cast("int")).cast("int")


def _join_sources(docs: DataFrame, sources: DataFrame) -> DataFrame:
    # Join on a digest to keep the lookup rows small regardless of source name length.
    digest = sha2(col("source").cast("string"), 256)
    wrapped_docs = wrap_rows(docs, id=col("ticket"), source=digest)
    joined = lookup_join(
        wrapped_docs,
        sources.withColumn("source", digest),
        ["source"],
        "left",
        row_salt(),
    )
    return unwrap_rows(
        joined, **{name: col(name) for name in sources.columns if name != "source"}
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), value)
            for name, value in zip(weights, values)
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    keyed_sources = sources.withColumns(
        {"corpus": lit(0), "is_unnamed": col("source").isNull()}
    )
    ranked = (
        build_ordered_window(keyed_sources, ["corpus"], ["is_unnamed", "source"])
        .running_sum(rank=lit(1))
        .rows
    )
    weight = get(lit(values), ((col("rank") - 1) % len(values)).cast("int"))
    return ranked.select(*sources.columns, weight.alias("weight"))


def _size_per_weight(sources: DataFrame, share: float, max_rate: int) -> float:
    """Compute the target size per unit of weight by iteratively redistributing the excess from capped sources."""
    unit_size = 0.0
    while True:
        is_capped = col("weight") * unit_size >= col("source_size") * max_rate
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_unit_size := (share * total_size - max_rate * capped_size)
                / uncapped_weight
            )
            <= unit_size
        ):
            return unit_size
        unit_size = next_unit_size
