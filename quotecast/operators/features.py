"""Rolling features and direction labels over quote series.

Three feature definitions are in use and are kept apart on purpose:

* training: strict means (null until a full window of non-null values),
  momentum as a difference, rows with any null dropped afterwards;
* fallback training: as training, but momentum as a ratio times 100;
* serving: partial means over however many rows exist, momentum as a ratio,
  gaps filled (means take the price, momentum its neutral value, the volume
  mean the row's volume).

All windows count rows, not days, and run through
:mod:`quotecast.operators.series`, so a long or hot series is split into
bounded chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from .series import (
    CHUNK,
    DAILY_BUCKET_SECONDS,
    POS,
    LEN,
    clean_doubles,
    number_rows,
    SeriesWindow,
    series_order,
    time_bucket,
    window_columns,
)

# Tie-break columns that, with the date, order one symbol's daily quotes.
QUOTE_TIEBREAK = ["Price", "Open", "High", "Low", "Volume", "Change_Pct"]


def _q(c: str) -> str:
    return f"`{c}`"


def strict_mean(c: str, w: SeriesWindow, n: int) -> Column:
    """Mean of the last ``n`` values, null unless all ``n`` rows exist with non-null values."""
    f = w.rows(n)
    return F.expr(f"CASE WHEN count({_q(c)}) OVER {f} = {n} THEN avg({_q(c)}) OVER {f} END")


def partial_mean(c: str, w: SeriesWindow, n: int) -> Column:
    """Mean of the non-null values among the row and up to ``n - 1`` rows before it."""
    return F.expr(f"avg({_q(c)}) OVER {w.rows(n)}")


def momentum(price: str, w: SeriesWindow, kind: str, lag: int = C.MOMENTUM_LAG) -> Column:
    """Price against the price ``lag`` rows back: a difference, or a ratio times 100.

    A ratio over a zero earlier price is null, never infinite.
    """
    earlier = f"lag({_q(price)}, {lag}) OVER {w.ordered()}"
    if kind == "difference":
        return F.expr(f"{_q(price)} - {earlier}")
    if kind == "ratio":
        return F.expr(f"try_divide({_q(price)}, {earlier}) * 100.0")
    raise ValueError(f"unknown momentum kind {kind!r}")


def next_value(c: str, w: SeriesWindow) -> Column:
    """The value of ``c`` on the next row of the series."""
    return F.expr(f"lead({_q(c)}, 1) OVER {w.ordered()}")


def direction_label(price: str, w: SeriesWindow, unknown: str = "0") -> Column:
    """1 when the next row's price is strictly higher, else 0.

    ``unknown='null'`` makes the label null when there is no next row or
    either price is missing, instead of 0.
    """
    nxt = f"lead({_q(price)}, 1) OVER {w.ordered()}"
    p = _q(price)
    if unknown == "0":
        return F.expr(f"CASE WHEN {nxt} > {p} THEN 1 ELSE 0 END")
    if unknown == "null":
        return F.expr(f"CASE WHEN {nxt} IS NULL OR {p} IS NULL THEN NULL WHEN {nxt} > {p} THEN 1 ELSE 0 END")
    raise ValueError("unknown must be '0' or 'null'")


def quote_series(df: DataFrame, keys: Sequence[str] = ("Symbol",)) -> DataFrame:
    """Prepared daily quotes as numbered series: NaN as null, null dates out, ``_pos`` and ``_len`` added.

    Order within a symbol: date, then price, open, high, low, volume and
    change ascending with nulls first.  Exact repeats stay as separate rows.
    """
    cols = [c for c in C.DOUBLE_COLUMNS if c in df.columns]
    clean = clean_doubles(df, cols).where(F.col("Date").isNotNull())
    order = series_order(["Date"] + [c for c in QUOTE_TIEBREAK if c in clean.columns])
    return number_rows(clean, list(keys), order, time_bucket("Date", DAILY_BUCKET_SECONDS))


def feature_columns(
    w: SeriesWindow,
    averages: str,
    momentum_kind: str | Sequence[str] | None,
    label: str | None = None,
    next_price: bool = False,
    price: str = "Price",
    volume: str = "Volume",
) -> dict[str, Column]:
    """The feature (and optional label) columns for one series window.

    ``averages`` is ``'strict'`` or ``'partial'``.  ``momentum_kind`` names one
    kind (column ``Momentum_5``) or several (columns ``Momentum_5_<kind>``).
    """
    mean = strict_mean if averages == "strict" else partial_mean
    cols = {
        "SMA_5": mean(price, w, C.SHORT_WINDOW),
        "SMA_20": mean(price, w, C.LONG_WINDOW),
        "Volume_SMA_20": mean(volume, w, C.LONG_WINDOW),
    }
    if isinstance(momentum_kind, str):
        cols["Momentum_5"] = momentum(price, w, momentum_kind)
    elif momentum_kind:
        for k in momentum_kind:
            cols[f"Momentum_5_{k}"] = momentum(price, w, k)
    if label is not None:
        cols["Target"] = direction_label(price, w, label)
    if next_price:
        cols["_next_price"] = next_value(price, w)
    return cols


def with_features(
    numbered: DataFrame,
    keys: Sequence[str],
    averages: str,
    momentum_kind: str | Sequence[str] | None,
    label: str | None = None,
    next_price: bool = False,
    price: str = "Price",
    volume: str = "Volume",
    keep_chunk: bool = False,
) -> DataFrame:
    """Add feature columns to numbered series (see :func:`quote_series`)."""
    lookahead = 1 if (label is not None or next_price) else 0
    return window_columns(
        numbered,
        keys,
        lambda w: feature_columns(w, averages, momentum_kind, label, next_price, price, volume),
        lookback=C.LONG_WINDOW - 1,
        lookahead=lookahead,
        keep_chunk=keep_chunk,
    )


def serving_fill(
    df: DataFrame, momentum_kind: str = "ratio", price: str = "Price", volume: str = "Volume"
) -> DataFrame:
    """Fill serving gaps: means take the price, momentum its neutral value, volume mean the volume or 0."""
    neutral = 100.0 if momentum_kind == "ratio" else 0.0
    return df.withColumns(
        {
            "SMA_5": F.coalesce(F.col("SMA_5"), F.col(price)),
            "SMA_20": F.coalesce(F.col("SMA_20"), F.col(price)),
            "Momentum_5": F.coalesce(F.col("Momentum_5"), F.lit(neutral)),
            "Volume_SMA_20": F.coalesce(F.col("Volume_SMA_20"), F.col(volume), F.lit(0.0)),
        }
    )


TRAINING_COLUMNS = C.QUOTE_COLUMNS + C.FEATURES + ["Target"]
SERVING_COLUMNS = ["Symbol", "Date", "Price", "Volume"] + C.FEATURES


@dataclass(frozen=True)
class FeatureSpec:
    """One definition of the model features.

    ``averages``: 'strict' (null until a full window) or 'partial' (whatever
    rows exist).  ``momentum``: 'difference' or 'ratio'.  ``missing``: 'drop'
    (rows with any null go) or 'fill' (the scorer's fills).  ``label``: add
    the next-day direction label.
    """

    averages: str
    momentum: str
    missing: str
    label: bool


# Training: strict means, difference momentum, incomplete rows dropped.
TRAIN = FeatureSpec("strict", "difference", "drop", True)
# Fallback training: as training, with ratio momentum.
FALLBACK = FeatureSpec("strict", "ratio", "drop", True)
# Serving: partial means, ratio momentum, gaps filled, no label.
SERVE = FeatureSpec("partial", "ratio", "fill", False)


def build(quotes: DataFrame, spec: FeatureSpec, keep_position: bool = False) -> DataFrame:
    """Feature table of prepared quotes under ``spec``, per symbol in series order.

    ``keep_position`` keeps ``_pos`` (the row's place in its full series) and
    ``_chunk`` (its window chunk) for holdouts that rank the kept rows.
    """
    feats = with_features(quote_series(quotes), ["Symbol"], spec.averages, spec.momentum,
                          label="0" if spec.label else None, keep_chunk=keep_position)
    extra = [POS, CHUNK] if keep_position else []
    if spec.missing == "fill":
        return serving_fill(feats, spec.momentum).select(*SERVING_COLUMNS, *extra)
    cols = TRAINING_COLUMNS if spec.label else C.QUOTE_COLUMNS + C.FEATURES
    return feats.na.drop("any", subset=cols).select(*cols, *extra)


def training_table(
    history: DataFrame, momentum_kind: str = "difference", keep_position: bool = False
) -> DataFrame:
    """Strict features, the chosen momentum and labels; then rows with any null dropped."""
    spec = TRAIN if momentum_kind == "difference" else FALLBACK
    return build(history, spec, keep_position)


def training_table_both(history: DataFrame) -> DataFrame:
    """Training rows (difference momentum) with the ratio momentum kept alongside as ``Momentum_5_ratio``.

    Scoring a saved model on training rows needs whichever momentum the model
    declares; computing both in one window pass avoids a second shuffle.
    """
    feats = with_features(
        quote_series(history), ["Symbol"], "strict", ["difference", "ratio"], label="0", keep_chunk=True
    ).withColumnRenamed("Momentum_5_difference", "Momentum_5")
    out = feats.na.drop("any", subset=TRAINING_COLUMNS)
    return out.select(*TRAINING_COLUMNS, "Momentum_5_ratio", POS, CHUNK)


def serving_table(live: DataFrame, momentum_kind: str = "ratio", next_price: bool = False) -> DataFrame:
    """Serving features for every live quote: partial means, momentum, fills; no row dropped."""
    feats = with_features(quote_series(live), ["Symbol"], "partial", momentum_kind, next_price=next_price)
    filled = serving_fill(feats, momentum_kind)
    extra = ["_next_price"] if next_price else []
    return filled.select(*SERVING_COLUMNS, *extra)
