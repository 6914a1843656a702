"""Resample sources to target mixture weights using entropy balancing.

Among all sampling rates that meet each source's target word count and preserve the language
distribution, this finds those closest in KL divergence to a uniform rate of 1. By convex duality, a
document's rate is ``exp(source multiplier + language multiplier)``, capped at ``max_copies``.

The multipliers are fitted with Newton's method. In each iteration, tasks solve for their own source
multipliers and aggregate the gradient and Hessian for the language multipliers. Only a vector and a
matrix over languages are collected to the driver, regardless of the number of sources.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    struct,
    try_divide,
    when,
)

from tillhouse.llm.arrays import to_list_array
from tillhouse.llm.frames import (
    hash_to_uniform,
    stored,
    unwrap_rows,
    word_count,
    wrap_rows,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sequences import with_running_totals

# Ridge penalty on the language multipliers. It relaxes language constraints that conflict with source targets.
LANGUAGE_TOLERANCE = 0.01
MAX_ITERATIONS = 30
TOLERANCE = 1e-4


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    held_languages: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, sampling ``rate`` and ``copies``, and its source's ``source_size`` and ``target``.

    A budget of ``share`` times the total size is allocated to sources by ``weights`` (``source``, ``weight``).
    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed. As far
    as the targets allow, each of the top ``held_languages`` values of ``lang`` keeps its share of words, as
    do the remaining languages combined. ``size`` defaults to the word count. ``copies`` is the rate rounded
    up or down so that each source is within half a document of its target. Results are deterministic.

    A null source is treated like any other. Sources without a weight and null or empty texts get zero
    copies. Long texts are never truncated. Rows with the same id, size, source and language, such as
    duplicates, are rounded as one document and get the same number of copies. Other columns pass through
    unless they share a name with an output column. Empty input produces an empty result.
    """
    size = coalesce(word_count("text") if size is None else size, lit(0)).cast("long")
    rows = wrap_rows(docs, "source", "lang", "doc_id", size.alias("size"))
    doc_sizes = stored(rows.drop("original"))
    source_lang_sizes = stored(
        doc_sizes.groupBy("source", "lang").agg(F.sum("size").alias("size"))
    )

    language_sizes = (
        source_lang_sizes.dropna(subset="lang")
        .groupBy("lang")
        .agg(F.sum("size").alias("size"))
    )
    top_languages = dict(
        language_sizes.orderBy(desc("size"), "lang").limit(held_languages).collect()
    )
    total_size = source_lang_sizes.agg(F.sum("size")).first()[0] or 0
    stratum = coalesce(
        array_position(lit(list(top_languages)).cast("array<string>"), col("lang")),
        lit(0),
    )
    stratum_sizes = np.array(
        [total_size - sum(top_languages.values()), *top_languages.values()], float
    )

    size_aggs = (
        F.sum(when(stratum == index, col("size")).otherwise(0.0))
        for index in range(len(stratum_sizes))
    )
    sources = source_lang_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), array(*size_aggs).alias("sizes")
    )
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = stored(lookup_join(sources, source_weights, "source", match_null=True))
    sources, allocated_size = _with_targets(sources, share * total_size, max_copies)
    multipliers = _fit_language_multipliers(
        sources, stratum_sizes * allocated_size / max(total_size, 1), max_copies
    )
    plan = stored(
        sources.select(
            "source",
            "source_size",
            "target",
            _rates_column(multipliers, max_copies).alias("rates"),
        )
    )

    def with_rates(documents: DataFrame, source_plan: DataFrame) -> DataFrame:
        rate = when(col("size") > 0, col("rates")[stratum.cast("int")]).otherwise(0.0)
        doc_rates = lookup_join(
            documents, source_plan, "source", match_null=True
        ).withColumn("rate", rate)
        # Pareto sampling: selecting the lowest ranking keys (``ticket``) rounds each document up
        # with a probability given by the fractional part of its rate.
        uniform = hash_to_uniform(lit(seed), "doc_id", "size")
        fraction = col("rate") % 1
        return doc_rates.withColumn(
            "ticket", try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)
        )

    plan = stored(
        lookup_join(
            plan,
            _compute_rounding_cutoffs(with_rates(doc_sizes, plan)),
            "source",
            match_null=True,
        )
    )
    copies = floor("rate") + when(col("ticket") <= col("last_ticket"), 1).otherwise(0)
    mixture = with_rates(rows, plan).withColumn("copies", copies)
    return unwrap_rows(mixture, "size", "source_size", "target", "rate", "copies")


def build_mixed_corpus(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Repeat each row of ``docs`` ``copies`` times, as computed by ``mix_sources`` with the given options."""
    wrapped = docs.select(
        struct("*").alias("document"),
        "doc_id",
        "source",
        "lang",
        word_count("text").alias("size"),
    )
    mixture = mix_sources(wrapped, weights, size=col("size"), **options)
    return mixture.select(inline(array_repeat("document", col("copies").cast("int"))))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = docs.select(col("source").isNull().alias("is_null"), "source").distinct()
    ranked = with_running_totals(
        sources, [], ["is_null", "source"], {"rank": lit(1).cast("long")}
    )
    index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select("source", lit(list(map(float, cycle)))[index].alias("weight"))


def _with_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> tuple[DataFrame, float]:
    """Allocate the budget by weighted water-filling until it is exhausted or all sources are capped.

    Returns the sources with a ``target`` column, and the total size allocated.
    """
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    limit = col("source_size") * max_copies
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * level >= limit)
        aggs = (
            count_if(is_capped),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        )
        num_capped, capped_size, uncapped_weight = (
            value or 0 for value in sources.agg(*aggs).first()
        )
        if num_capped == prev_num_capped or not uncapped_weight:
            return (
                sources.withColumn("target", least(weight * level, limit)),
                capped_size + level * uncapped_weight,
            )
        level = max(level, (budget - capped_size) / uncapped_weight)
        prev_num_capped = num_capped


def _fit_language_multipliers(
    sources: DataFrame, target_sizes: np.ndarray, max_copies: int
) -> np.ndarray:
    """Fit the language multipliers with Newton's method, halving any step that does not reduce the error."""
    scale = np.maximum(target_sizes, 1)
    multipliers = np.zeros(len(target_sizes))
    step = np.zeros(len(target_sizes))
    best_error = np.inf
    for _ in range(MAX_ITERATIONS):
        sampled_sizes, hessian = _dual_derivatives(
            sources, multipliers + step, max_copies
        )
        gradient = (
            sampled_sizes
            - target_sizes
            + LANGUAGE_TOLERANCE * scale * (multipliers + step)
        )
        error = np.linalg.norm(gradient / scale)
        if error >= best_error:
            step /= 2
            continue
        multipliers = multipliers + step
        best_error = error
        # A near-zero Hessian means that no source can rebalance between languages.
        if error < TOLERANCE or (np.diag(hessian) < TOLERANCE * scale).all():
            break
        step = -np.linalg.solve(hessian + LANGUAGE_TOLERANCE * np.diag(scale), gradient)
        step /= max(1, np.abs(step).max() / 2)
    # Round off floating-point noise from Spark's nondeterministic summation order.
    return multipliers.round(6)


def _dual_derivatives(
    sources: DataFrame, multipliers: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled size per language and its Jacobian in the multipliers, holding source targets fixed."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, rates = _solve_source_rates(
                batch["sizes"], batch["target"], multipliers, max_copies
            )
            uncapped = sizes * rates * (rates < max_copies)
            schur = np.diag(uncapped.sum(axis=0)) - uncapped.T @ (
                uncapped / np.maximum(uncapped.sum(axis=1, keepdims=True), 1e-300)
            )
            terms = np.vstack([(sizes * rates).sum(axis=0), schur]).ravel()
            yield pa.record_batch({"place": np.arange(len(terms)), "term": terms})

    totals = np.zeros((len(multipliers) + 1, len(multipliers)))
    partial_sums = sources.select("sizes", "target").mapInArrow(
        compute_partial_sums, "place long, term double"
    )
    for index, total in partial_sums.groupBy("place").sum("term").collect():
        totals.flat[index] = total
    return totals[0], totals[1:]


def _solve_source_rates(
    sizes: pa.Array, targets: pa.Array, multipliers: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's sizes and rates by language, solving for the source multiplier that meets its target.

    The sampled size is concave and piecewise linear in ``exp(source multiplier)``, so Newton's method
    needs at most one step per language.
    """
    sizes = sizes.flatten().to_numpy().reshape(-1, len(multipliers))
    language_factors = np.exp(multipliers - multipliers.max())
    source_factors = np.zeros(len(sizes))
    rates = np.zeros_like(sizes)
    for _ in multipliers:
        slope = (sizes * language_factors * (rates < max_copies)).sum(axis=1)
        shortfall = np.maximum(targets.to_numpy() - (sizes * rates).sum(axis=1), 0)
        source_factors += np.divide(
            shortfall, slope, out=np.zeros_like(source_factors), where=slope > 0
        )
        rates = np.minimum(source_factors[:, None] * language_factors, max_copies)
    return sizes, rates


def _rates_column(multipliers: np.ndarray, max_copies: int) -> Column:
    @arrow_udf("array<double>")
    def compute_rates(sizes: pa.Array, targets: pa.Array) -> pa.Array:
        return to_list_array(
            list(_solve_source_rates(sizes, targets, multipliers, max_copies)[1])
        )

    return compute_rates("sizes", "target")


def _compute_rounding_cutoffs(doc_rates: DataFrame) -> DataFrame:
    """Return the highest ``ticket`` to round up per source, chosen to offset the size lost by rounding down."""
    by_ticket = doc_rates.dropna(subset="ticket").groupBy("source", "ticket")
    rounding_loss = (col("size") * (col("rate") % 1)).cast("decimal(28, 6)")
    by_ticket = stored(
        by_ticket.agg(F.sum("size").alias("size"), F.sum(rounding_loss).alias("lost"))
    )
    shortfalls = by_ticket.groupBy("source").agg(F.sum("lost").alias("owed"))
    running_totals = with_running_totals(
        by_ticket.drop("lost"), ["source"], ["ticket"], {"so_far": col("size")}
    )
    rounded_up = lookup_join(
        running_totals, shortfalls, "source", match_null=True
    ).filter("so_far - size / 2 <= owed")
    return rounded_up.groupBy("source").agg(F.max("ticket").alias("last_ticket"))
