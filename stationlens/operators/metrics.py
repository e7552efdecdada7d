"""Binary classification metrics as grouped aggregations.

Inputs carry a label y in {0, 1} and a logit z (probability p = sigmoid(z)).
Log loss uses the numerically stable form max(z, 0) - z*y + log(1 + exp(-|z|)).
ROC AUC is exact: scores are reduced to (score, positives, negatives) and the
negatives ranked below each score come from distributed running totals, so
no group is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlens.operators.ranking import prefix_totals


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def logit_to_class(z: Column) -> Column:
    """Class 1.0 when sigmoid(z) > 0.5, else 0.0."""
    return (sigmoid(z) > 0.5).cast("double")


def log_loss_term(z: Column, y: Column) -> Column:
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def pointwise_metrics(scored: DataFrame, groups: list[str], label: str = "label",
                      logit: str = "logit") -> DataFrame:
    """rows, log_loss, accuracy and f1 per group."""
    y, z = F.col(label), F.col(logit)
    pred = logit_to_class(z)
    tp = F.count_if((pred == 1.0) & (y == 1.0))
    fp = F.count_if((pred == 1.0) & (y == 0.0))
    fn = F.count_if((pred == 0.0) & (y == 1.0))
    f1 = F.coalesce(F.try_divide(2.0 * tp, F.when((2 * tp + fp + fn) > 0, 2 * tp + fp + fn)),
                    F.lit(0.0))
    return scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(log_loss_term(z, y)).alias("log_loss"),
        F.avg((pred == y).cast("double")).alias("accuracy"),
        f1.alias("f1"))


def roc_auc(scored: DataFrame, groups: list[str], label: str = "label",
            score: str = "logit") -> DataFrame:
    """Exact area under the ROC curve per group; ties count half; NULL with one class."""
    per_score = scored.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1.0).alias("_pos"),
        F.count_if(F.col(label) == 0.0).alias("_neg"))
    ranked = prefix_totals(per_score, groups, [score], "_neg", below="_neg_below",
                           total="_neg_total")
    out = ranked.groupBy(*groups).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_won"),
        F.sum("_pos").alias("_p"), F.first("_neg_total").alias("_n"))
    pairs = F.col("_p") * F.col("_n")
    return out.select(*groups, F.try_divide(F.col("_won"), F.when(pairs > 0, pairs))
                      .cast("double").alias("auc"))


def binary_metrics(scored: DataFrame, groups: list[str], label: str = "label",
                   logit: str = "logit") -> DataFrame:
    """rows, log_loss, accuracy, f1 and auc per group."""
    point = pointwise_metrics(scored, groups, label, logit)
    auc = roc_auc(scored, groups, label, logit)
    return point.join(auc, on=groups, how="left")
