"""Holdout metrics as aggregates: accuracy, confusion counts and the per-class report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_sums(label: Column, prediction: Column, prefix: str = "") -> list[Column]:
    """tn, fp, fn, tp counts as aggregate expressions (rows with a null prediction count nowhere)."""
    return [
        F.count_if((label == 0) & (prediction == 0)).alias(f"{prefix}tn"),
        F.count_if((label == 0) & (prediction == 1)).alias(f"{prefix}fp"),
        F.count_if((label == 1) & (prediction == 0)).alias(f"{prefix}fn"),
        F.count_if((label == 1) & (prediction == 1)).alias(f"{prefix}tp"),
    ]


def accuracy(df: DataFrame, label: str = "Target", prediction: str = "prediction") -> DataFrame:
    """One row: test_rows, correct, accuracy (null when there are no rows)."""
    return df.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct"), F.col("test_rows")).cast("double"))


def _div0(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(df: DataFrame, label: str = "Target", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    Classes are those seen among labels or predictions; any 0/0 is 0.
    """
    c = df.agg(*confusion_sums(F.col(label), F.col(prediction)))
    tn, fp, fn, tp = (F.col(n) for n in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp

    def cls(name, hit, wrong_pred, missed):
        p = _div0(hit, hit + wrong_pred)
        r = _div0(hit, hit + missed)
        f1 = _div0(F.lit(2.0) * p * r, p + r)
        support = hit + missed
        present = (hit + wrong_pred + missed) > 0
        return name, p, r, f1, support, present

    c0 = cls("0", tn, fn, fp)
    c1 = cls("1", tp, fp, fn)
    n_present = c0[5].cast("int") + c1[5].cast("int")

    def pick(cl, i):
        return F.when(cl[5], cl[i]).otherwise(F.lit(0.0))

    def macro(i):
        return _div0(pick(c0, i) + pick(c1, i), n_present)

    def weighted(i):
        return _div0(pick(c0, i) * c0[4] + pick(c1, i) * c1[4], total)

    def row(name, p, r, f1, support, keep):
        return F.when(
            keep,
            F.struct(
                F.lit(name).alias("row"),
                p.cast("double").alias("precision"),
                r.cast("double").alias("recall"),
                f1.cast("double").alias("f1"),
                support.cast("bigint").alias("support"),
            ),
        )

    rows = F.array(
        row("0", c0[1], c0[2], c0[3], c0[4], c0[5]),
        row("1", c1[1], c1[2], c1[3], c1[4], c1[5]),
        row("accuracy", F.lit(None), F.lit(None), _div0(tn + tp, total), total, F.lit(True)),
        row("macro avg", macro(1), macro(2), macro(3), total, F.lit(True)),
        row("weighted avg", weighted(1), weighted(2), weighted(3), total, F.lit(True)),
    )
    return c.select(F.inline(F.filter(rows, lambda x: x.isNotNull())))
