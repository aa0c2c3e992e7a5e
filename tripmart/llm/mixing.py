"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Uses only built-in Spark functions. Documents are aggregated into cells, one per combination of labels. Iterative
proportional fitting (IPF) finds a sampling rate for each cell, and documents are sampled deterministically by hash.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.corpus import unique_column_name, text_or_empty
from tripmart.operators.skew import lookup_join
from tripmart.sources.scratch import materialize

log = logging.getLogger(__name__)

ITERATIONS_PER_JOB = 6
# Up to this many cells are fitted in a single task, which avoids a shuffle per margin in every iteration.
MAX_CELLS_IN_ONE_TASK = 100_000
# Keeps the scaling factors finite when a target can't be met.
MAX_FACTOR = 1e9

# Keywords and symbols used to infer a topic for corpora without topic labels.
TOPIC_KEYWORDS = {
    "legal": ("license", "licence", "copyright", "rights reserved"),
    "science": ("theorem", "experiment", "hypothesis"),
    "software": ("function", "import ", "password", "api_key"),
    "web": ("http", "www.", "@"),
}


@dataclass(frozen=True)
class Tempered:
    """Temperature sampling: label shares are proportional to tokens ** `exponent` (1 is unchanged, 0 is uniform)."""

    exponent: float


# Weights by label, which needn't sum to 1. Omitted labels get weight 0; the key None represents the null label.
Target = Mapping[str | None, float] | Tempered


def word_count() -> Column:
    """Count a document's whitespace-separated words, as a token count that needs no vocabulary."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("bigint")


def keyword_topic(
    keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS, default: str = "general"
) -> Column:
    """Return the topic with the most of its lowercase keywords in the text. Ties go to the topic listed first."""

    def count_hits_by_topic(text: Column) -> Column:
        hits = [
            sum((text.contains(word).cast("int") for word in words), F.lit(0))
            for words in keywords.values()
        ]
        return F.array(F.lit(0), *hits)

    def select_best_topic(hits: Column) -> Column:
        return F.lit([default, *keywords])[
            F.array_position(hits, F.array_max(hits)) - 1
        ]

    # Wrap each intermediate value in a single-element array so that it is evaluated only once.
    return F.transform(
        F.transform(F.array(F.lower(text_or_empty())), count_hits_by_topic),
        select_best_topic,
    )[0]


def mix_documents(
    documents: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add each document's sampling `rate` and its sampled number of `copies`, whose expected value is `rate`.

    `targets` maps label columns to their target shares of `n_tokens`; see `calibrate_rates`. Sampling uses a hash
    of `seed`, doc_id and `n_tokens`, so it is deterministic across retries and repartitioning, and duplicate rows
    get the same result. No rows are dropped here; `explode_copies` does that.
    """
    key_col = unique_column_name(documents, "cell")
    rates = calibrate_rates(documents, targets, token_share, max_copies).select(
        _cell_key(targets).alias(key_col), "rate"
    )
    joined = lookup_join(
        documents.drop("rate").withColumn(key_col, _cell_key(targets)), rates, [key_col]
    ).drop(key_col)
    uniform_draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "n_tokens"), 2**52) / 2**52
    return joined.withColumn(
        "copies",
        (F.floor("rate") + (uniform_draw < F.col("rate") % 1).cast("int")).cast("int"),
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Build the sampled mixture by repeating each row `copies` times, with a 1-based `copy` index."""
    return mixed.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def mixture_report(mixed: DataFrame, targets: Mapping[str, Target]) -> DataFrame:
    """Compare the sample from `mix_documents` with its targets, with one row per `margin` and observed `label`.

    Each row has the label's `n_tokens` and `drawn_tokens`, and its `found_share`, `target_share` and `drawn_share`
    of the margin. A share is null if the corresponding margin total is zero.
    """
    labels = _label_columns(targets)
    tokens = F.greatest("n_tokens", F.lit(0)).cast("bigint")
    sums = [F.sum(name).alias(name) for name in ("n_tokens", "drawn_tokens")]
    counts = mixed.select(
        *labels.values(),
        tokens.alias("n_tokens"),
        (tokens * F.col("copies")).alias("drawn_tokens"),
    )
    cells = materialize(counts.groupBy(*labels).agg(*sums))

    def aggregate_margin(name: str, label: str) -> DataFrame:
        weight = F.when(
            F.col("n_tokens") > 0,
            _target_weight("label", targets[name], F.col("n_tokens")),
        ).otherwise(0.0)
        by_label = cells.groupBy(
            F.lit(name).alias("margin"), F.col(label).alias("label")
        )
        return by_label.agg(*sums).withColumn("weight", weight)

    margins = reduce(DataFrame.union, map(aggregate_margin, targets, labels))
    share_sources = {
        "found_share": "n_tokens",
        "target_share": "weight",
        "drawn_share": "drawn_tokens",
    }
    # There is only one row per target, so the totals are small enough to broadcast.
    totals = margins.groupBy("margin").agg(
        *(F.sum(col).alias(f"total_{col}") for col in share_sources.values())
    )
    shares = [
        F.try_divide(col, f"total_{col}").alias(share)
        for share, col in share_sources.items()
    ]
    return margins.join(F.broadcast(totals), "margin").select(
        "margin", "label", "n_tokens", "drawn_tokens", *shares
    )


def calibrate_rates(
    documents: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    max_copies: int = 1,
    tolerance: float = 1e-4,
    max_iterations: int = 120,
) -> DataFrame:
    """Fit sampling rates with IPF, returning one row per cell with its labels, `n_tokens` and `rate`.

    The token budget is `token_share` of all tokens. Each iteration scales the cells to every margin in turn, capping
    rates at `max_copies`, until no rate changes by more than `tolerance`. If the corpus can't meet the targets,
    underrepresented cells are sampled in full and a warning reports the shortfall. Labels are compared as strings,
    and null is a regular label. The weight of a label without tokens is redistributed among the rest. Null or
    negative token counts are treated as 0, and a label without tokens is sampled at `token_share` unless its target
    is 0.
    """
    if not targets or not token_share > 0 or max_copies < 1 or max_iterations < 1:
        raise ValueError(
            "there must be a target, and token_share, max_copies and max_sweeps must be positive"
        )
    labels = list(_label_columns(targets))
    grouped = documents.groupBy(*_label_columns(targets).values())
    cells = materialize(
        grouped.agg(F.sum(F.greatest("n_tokens", F.lit(0))).alias("n_tokens"))
    )
    num_cells, total_tokens = cells.agg(
        F.count("*"), F.zeroifnull(F.sum("n_tokens"))
    ).first()

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if num_cells <= MAX_CELLS_IN_ONE_TASK else df

    cells = _with_target_tokens(
        coalesce_if_small(cells),
        dict(zip(labels, targets.values())),
        token_share * total_tokens,
    )
    cells = cells.withColumn("factor", F.lit(float(token_share)))
    rate = F.least("factor", F.lit(float(max_copies)))
    for _ in range(math.ceil(max_iterations / ITERATIONS_PER_JOB)):
        cells = cells.withColumn("rate_before", rate)
        for label in labels * ITERATIONS_PER_JOB:
            cells = cells.withColumn(
                "factor",
                F.least(
                    F.col("factor") * _correction_factor(label, rate), F.lit(MAX_FACTOR)
                ),
            )
        cells = coalesce_if_small(materialize(cells))
        errors = F.array(
            *(
                F.abs(1 - F.try_divide(F.lit(1), _correction_factor(label, rate)))
                for label in labels
            )
        )
        convergence = cells.select(
            F.abs(rate - F.col("rate_before")).alias("move"),
            F.array_max(errors).alias("miss"),
        )
        max_delta, max_error = convergence.agg(
            F.zeroifnull(F.max("move")), F.zeroifnull(F.max("miss"))
        ).first()
        if min(max_delta, max_error) <= tolerance:
            break
    if max_error > 10 * tolerance:
        log.warning("the mixture misses a label's target by %.1f%%", 100 * max_error)
    return cells.select(*labels, "n_tokens", rate).toDF(*targets, "n_tokens", "rate")


def _label_columns(targets: Mapping[str, Target]) -> dict[str, Column]:
    """Cast each margin's label column to string, aliased to avoid collisions with intermediate columns."""
    return {
        f"label_{i}": F.col(name).cast("string").alias(f"label_{i}")
        for i, name in enumerate(targets)
    }


def _cell_key(targets: Mapping[str, Target]) -> Column:
    """Serialize a cell's labels into a single null-safe join key."""
    labels = F.to_json(F.array(*(F.col(name).cast("string") for name in targets)))
    # A nullable key would make the join add a not-null filter that recomputes derived labels.
    return F.coalesce(labels, F.lit(""))


def _with_target_tokens(
    cells: DataFrame, targets: Mapping[str, Target], budget: float
) -> DataFrame:
    """Add one column per margin with the target token count for the cell's label."""
    cell_weights = []
    for label, target in targets.items():
        tokens = F.sum("n_tokens").over(Window.partitionBy(label))
        # Distribute a label's weight across its cells, so that the sum over all cells counts it once.
        cell_weights.append(
            (
                _target_weight(label, target, tokens) * F.try_divide("n_tokens", tokens)
            ).alias(label)
        )
        cells = cells.withColumn(
            f"wanted_{label}", _target_weight(label, target, tokens)
        )
    weight_totals = cells.select(*cell_weights).agg(*map(F.sum, targets)).first()
    scales = {
        f"wanted_{label}": budget / total if total else 1.0
        for label, total in zip(targets, weight_totals)
    }
    return cells.withColumns(
        {name: F.col(name) * scale for name, scale in scales.items()}
    )


def _target_weight(label: str, target: Target, tokens: Column) -> Column:
    if isinstance(target, Tempered):
        return F.pow(F.greatest(tokens, F.lit(1)), float(target.exponent))
    if not all(0 <= weight < math.inf for weight in target.values()):
        raise ValueError("target weights must be finite and not negative")
    lookup = {
        str(name): float(weight) for name, weight in target.items() if name is not None
    }
    weights = F.map_from_arrays(
        F.lit([*lookup]).cast("array<string>"),
        F.lit([*lookup.values()]).cast("array<double>"),
    )
    return F.when(F.isnull(label), float(target.get(None, 0))).otherwise(
        F.zeroifnull(weights[F.col(label)])
    )


def _correction_factor(label: str, rate: Column) -> Column:
    """Return the factor by which to scale a label's cell rates to reach its target token count."""
    target = F.col(f"wanted_{label}")
    expected = F.sum(F.col("n_tokens") * rate).over(Window.partitionBy(label))
    return F.coalesce(F.try_divide(target, expected), F.sign(target))
