"""Calibrate scores into probabilities using Platt scaling on their log odds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.numbers import sigmoid
from oddsmith.kernels.search import StoppingCriteria
from oddsmith.operators.joins import lookup
from oddsmith.operators.layout import Layout
from oddsmith.operators.levels import LevelDictionary
from oddsmith.sources.descriptor import Field
from oddsmith.sources.folders import materialize_summary
from oddsmith.training.grouped import fit_per_group

# Scores are clipped to [epsilon, 1 - epsilon] to keep their log odds finite.
SCORE_EPSILON = 1e-6

_LAYOUT = Layout([Field("log_odds", continuous=True)], LevelDictionary.of({}))


def recalibrate(scored: DataFrame, group_col: str) -> DataFrame:
    """Add each group's ``fitted_rows``, ``slope`` and ``intercept``, and the ``calibrated_score``.

    Fits a logistic regression of the label on the score's log odds for each group, using rows with
    a 0/1 label and a score in [0, 1]. If a group's classes do not overlap, there is no finite
    optimal slope and the results are null. The input is scanned multiple times.
    """
    clipped = F.least(
        F.greatest("score", F.lit(SCORE_EPSILON)), F.lit(1 - SCORE_EPSILON)
    )
    log_odds = F.when(F.col("score").between(0, 1), F.log(clipped / (1 - clipped)))
    labelled = (
        scored.select(group_col, "label", log_odds.alias("x"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    overlap_sql = "max(IF(label = {0}, x, NULL)) > min(IF(label != {0}, x, NULL))"
    overlap = F.expr(f"{overlap_sql.format(0)} AND {overlap_sql.format(1)} AS overlap")
    summary = labelled.groupBy(group_col).agg(
        F.count("*").alias("fitted_rows"), overlap
    )
    groups, num_groups = materialize_summary(summary, "score-groups")

    examples = lookup(
        labelled.withColumn("codes", F.array("x")), groups, [group_col], num_groups
    )
    fits = fit_per_group(
        examples.filter("overlap"),
        _LAYOUT,
        group_col,
        0.0,
        stop=StoppingCriteria(slope=1e-11),
    )
    coefficients = fits.selectExpr(
        group_col, "zeroifnull(get(weights, 0)) AS slope", "intercept"
    )
    calibrations, _ = materialize_summary(
        groups.join(coefficients, group_col, "left"), "calibrations"
    )
    return lookup(scored, calibrations, [group_col], num_groups).select(
        *scored.columns,
        F.zeroifnull("fitted_rows").alias("fitted_rows"),
        "slope",
        "intercept",
        sigmoid(F.col("intercept") + F.col("slope") * log_odds).alias(
            "calibrated_score"
        ),
    )
