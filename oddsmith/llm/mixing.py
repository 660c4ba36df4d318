"""Temperature-based source mixing, implemented as block permutations under a token budget.

A source's weight is its token share raised to an exponent and normalized: 1 preserves the corpus
distribution, and 0 weights all sources equally. The exponent is found by bisection to reach a
target entropy without oversampling any source beyond an epoch limit. Each source's documents are
hashed into blocks of roughly equal size, the blocks are reordered every epoch, and sampling stops
at the source's quota. Only block totals are sorted across a source, so even a very large source is
distributed over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.functions.literals import column
from oddsmith.operators.joins import lookup
from oddsmith.operators.ordering import running_totals
from oddsmith.sources.folders import materialize_summary

# The default target entropy closes this fraction of the gap between corpus and maximum entropy.
DEFAULT_EXPONENT = 0.75
MAX_EPOCHS = 4.0
BLOCK_TOKENS = 1 << 16
BISECTION_STEPS = 50
DRAW_COLUMNS = ("epoch", "source_offset", "progress", "source_weight", "source_quota")


class MixPlan(NamedTuple):
    """Mixing parameters. A source's weight is ``tokens ** exponent / normaliser``."""

    exponent: float
    normaliser: float
    budget: int
    entropy: float
    most_epochs: float


def _bisect_nearest_feasible(
    is_feasible: Callable[[float], bool], target: float, safe: float
) -> float:
    """Return the feasible value closest to ``target``, bisecting between it and ``safe``."""
    if is_feasible(target):
        return target
    for _ in range(BISECTION_STEPS):
        midpoint = (target + safe) / 2
        target, safe = (target, midpoint) if is_feasible(midpoint) else (midpoint, safe)
    return safe


def _select_rows_with_tokens(
    docs: DataFrame, source_col: str, tokens: str
) -> DataFrame:
    """Select rows with a positive token count. ``source`` is a struct to make joins null-safe."""
    return docs.filter(column(tokens) > 0).select(
        F.struct("*").alias("row"),
        F.struct(column(source_col).alias("name")).alias("source"),
        column(tokens).cast("bigint").alias("tokens"),
    )


def _sum_tokens_by_source(df: DataFrame) -> DataFrame:
    return df.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))


def plan_mix(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_epochs: float = MAX_EPOCHS,
    budget: int | None = None,
    source_col: str = "source",
    tokens: str = "n_tokens",
) -> MixPlan:
    """Flatten the source weights just enough to reach ``target_entropy``, a fraction of the maximum.

    The ``max_epochs`` limit per source takes precedence over the target. ``budget`` defaults to the
    corpus's total token count. Only distinct source sizes are collected to the driver, and there
    are fewer than ``sqrt(2 * total_tokens)`` of them. A corpus with no tokens gets a budget of 0.
    """
    if target_entropy is not None and not 0 <= target_entropy <= 1:
        raise ValueError("The target entropy is a share from 0 to 1")
    histogram = (
        _sum_tokens_by_source(_select_rows_with_tokens(docs, source_col, tokens))
        .groupBy("source_tokens")
        .count()
        .toArrow()
    )
    sizes, source_counts = (
        values.to_numpy() for values in histogram.sort_by("source_tokens").columns
    )
    total = int(sizes @ source_counts)
    if not total:
        return MixPlan(1.0, 1.0, 0, 1.0, 0.0)
    budget = total if budget is None else budget
    if not 0 <= budget <= max_epochs * total:
        raise ValueError(
            f"{max_epochs} epochs of {total} tokens cannot fill a budget of {budget}"
        )

    def build_plan(exponent: float) -> MixPlan:
        normalizer = float(sizes**exponent @ source_counts)
        weights = sizes**exponent / normalizer
        max_entropy = math.log(source_counts.sum())
        entropy = (
            float(-(weights * np.log(weights)) @ source_counts / max_entropy)
            if max_entropy
            else 1.0
        )
        return MixPlan(
            exponent, normalizer, budget, entropy, float(budget * weights[0] / sizes[0])
        )

    if target_entropy is None:
        target_entropy = 1 - (1 - DEFAULT_EXPONENT) * (1 - build_plan(1.0).entropy)
    target_exponent = _bisect_nearest_feasible(
        lambda x: build_plan(x).entropy >= target_entropy, 1.0, safe=0.0
    )
    return build_plan(
        _bisect_nearest_feasible(
            lambda x: build_plan(x).most_epochs <= max_epochs, target_exponent, 1.0
        )
    )


def _schedule_block_epochs(blocked_df: DataFrame, seed: int) -> DataFrame:
    """Return the ``block_offset`` of each (block, epoch) that starts within its source's quota."""
    blocks_df = blocked_df.groupBy(
        "source", "block", "source_tokens", "source_quota"
    ).agg(F.sum("tokens").alias("block_tokens"))
    epochs = F.expr("sequence(0, CAST(source_quota DIV source_tokens AS INT))")
    block_epochs_df, row_count = materialize_summary(
        blocks_df.withColumn("epoch", F.explode(epochs)), "blocks"
    )
    sort_key = F.struct(
        "epoch", F.xxhash64(F.lit(seed), "source", "epoch", "block"), "block"
    )
    return (
        running_totals(
            block_epochs_df,
            sort_key,
            {"end": F.col("block_tokens")},
            ["source"],
            row_count,
        )
        .withColumn("block_offset", F.col("end") - F.col("block_tokens"))
        .filter("block_offset < source_quota")
        .select("source", "block", "epoch", "block_offset")
    )


def mix_sources(
    docs: DataFrame,
    plan: MixPlan,
    seed: int = 0,
    block_tokens: int = BLOCK_TOKENS,
    key_col: str = "doc_id",
    source_col: str = "source",
    tokens: str = "n_tokens",
) -> DataFrame:
    """Sample documents according to ``plan``, returning one row per draw with ``DRAW_COLUMNS`` added.

    ``source_offset`` is the draw's starting token offset within its source, and ``progress`` is that
    offset as a fraction of ``source_quota``. Sorting by ``progress`` interleaves the sources in
    proportion to their weights. Documents are never split, so a source may fall short of its quota
    by less than one document.

    Null is treated as a regular source. Rows without tokens are never sampled, and duplicate rows
    are treated as separate documents. Token counts are read several times and should be persisted.

    Sources of equal size get equal quotas, and a document longer than its source's quota is never
    sampled. Empty input produces empty output, and existing columns with the same name as an output
    column are overwritten.
    """
    nonempty_df = _select_rows_with_tokens(docs, source_col, tokens)
    weight = F.pow("source_tokens", plan.exponent) / plan.normaliser
    quota_cols = {
        "source_weight": weight,
        "source_quota": F.round(weight * plan.budget).cast("bigint"),
    }
    sources_df, num_sources = materialize_summary(
        _sum_tokens_by_source(nonempty_df).withColumns(quota_cols), "sources"
    )
    doc_hash = F.xxhash64(F.lit(seed), F.col("row")[key_col], "tokens")
    blocked_df = lookup(nonempty_df, sources_df, ["source"], num_sources).withColumn(
        "block", F.pmod(doc_hash, F.ceil(F.col("source_tokens") / block_tokens))
    )
    block_window = Window.partitionBy("source", "block").orderBy(doc_hash)
    preceding_tokens = F.sum("tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sampled_df = (
        blocked_df.withColumn("before", F.zeroifnull(preceding_tokens))
        .join(_schedule_block_epochs(blocked_df, seed), ["source", "block"])
        .withColumn("source_offset", F.col("block_offset") + F.col("before"))
        .filter("source_offset + tokens <= source_quota")
        .withColumn("progress", F.try_divide("source_offset", "source_quota"))
    )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in DRAW_COLUMNS
    ]
    return sampled_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *DRAW_COLUMNS
    )
