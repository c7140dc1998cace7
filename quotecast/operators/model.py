"""Direction models: the saved-model registry, scoring expressions and the logistic fit.

A model is one row of the registry table (``MODEL_SCHEMA``): an ordered
feature manifest, one weight per feature, an intercept and the momentum kind
its training used.  Scoring resolves one row once and turns it into a native
column expression, so predictions run inside whole-stage codegen.

Fitting minimises the sum of log-losses plus half the squared weight norm,
intercept unpenalised.  Each Newton step needs only the gradient and Hessian
sums, which Spark computes as one aggregate over the training rows (partial
aggregation keeps a hot group cheap); the small linear solve runs on those
sums.  Fitting per symbol runs the same steps for every symbol at once.
"""

from __future__ import annotations

import sys
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config as C

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("momentum_kind", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("active", T.BooleanType()),
    ]
)
MODEL_COLUMNS = [f.name for f in MODEL_SCHEMA.fields]

# Features the jobs compute; any other manifest name scores as 0.
KNOWN_FEATURES = list(C.FEATURES)

# Newton steps between reliable checkpoints of the per-key fitting state.
CHECKPOINT_EVERY = 4

# The registry is small by design; resolving more rows than this on the
# driver at once is refused, and multi-model jobs work in groups of it.
MODELS_PER_PASS = 256


class CorruptModelError(ValueError):
    """A saved model's weights do not match its feature manifest."""


class NotConvergedError(RuntimeError):
    """A fit ran out of steps before its weights settled."""


class OneClassError(ValueError):
    """Training rows hold a single class, so there is no direction to learn."""


# ---------------------------------------------------------------- registry

def validate(models: DataFrame) -> DataFrame:
    """Per model: ``status`` ('corrupt', 'unknown_feature' or 'ok') and its ``unknown`` feature names."""
    known = F.array(*[F.lit(f) for f in KNOWN_FEATURES])
    unknown = F.filter(F.col("features"), lambda f: ~F.array_contains(known, f))

    def bad_number(x):
        return x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))

    corrupt = (
        (F.size("weights") != F.size("features"))
        | F.exists(F.col("weights"), bad_number)
        | bad_number(F.col("intercept"))
        | ~F.coalesce(F.col("momentum_kind").isin(*C.MOMENTUM_KINDS), F.lit(False))
    )
    status = (
        F.when(corrupt, F.lit("corrupt"))
        .when(F.size(unknown) > 0, F.lit("unknown_feature"))
        .otherwise(F.lit("ok"))
    )
    return models.select("model_id", status.alias("status"), unknown.alias("unknown"))


def _as_dict(row) -> dict:
    d = row.asDict()
    d["features"] = list(d["features"] or [])
    d["weights"] = list(d["weights"] or [])
    return d


def check_model(model: dict) -> dict:
    if len(model["weights"]) != len(model["features"]):
        raise CorruptModelError(
            f"model {model.get('model_id')} has {len(model['weights'])} weights "
            f"for {len(model['features'])} features"
        )
    return model


def resolve(models: DataFrame, model_id: int | None = None) -> dict | None:
    """The requested model (default: the active one) as a checked dict, or None if absent."""
    cond = F.col("active") if model_id is None else F.col("model_id") == F.lit(model_id)
    rows = models.where(cond).limit(2).collect()
    if not rows:
        return None
    if len(rows) > 1:
        raise ValueError("more than one model matches; model ids and the active flag must be unique")
    return check_model(_as_dict(rows[0]))


def require(models: DataFrame, model_id: int | None = None) -> dict:
    m = resolve(models, model_id)
    if m is None:
        raise LookupError(f"no model {'active' if model_id is None else model_id} in the registry")
    return m


def model_groups(models: DataFrame, skip_corrupt: bool = True, size: int = MODELS_PER_PASS):
    """Every registry row as a dict (corrupt ones left out), in groups of at most ``size``.

    Rows reach the driver one partition at a time, so a large registry is
    never held whole; each group is meant for one pass over the scored rows.
    """
    group = []
    for row in models.orderBy("model_id").toLocalIterator():
        m = _as_dict(row)
        if skip_corrupt and len(m["weights"]) != len(m["features"]):
            continue
        group.append(m)
        if len(group) == size:
            yield group
            group = []
    if group:
        yield group


# ---------------------------------------------------------------- scoring

def margin(model: dict, columns: dict[str, Column] | None = None) -> Column:
    """``intercept + sum(weight * feature)`` in manifest order; unknown features count as 0."""
    columns = columns or {}
    m = F.lit(float(model["intercept"]))
    for name, w in zip(model["features"], model["weights"]):
        if name in KNOWN_FEATURES:
            m = m + F.lit(float(w)) * columns.get(name, F.col(name))
    return m


def score_columns(margin_col: Column) -> dict[str, Column]:
    """Prediction (1 when the margin is above 0) and both class probabilities."""
    p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin_col))
    return {
        "margin": margin_col,
        "prediction": F.when(margin_col.isNotNull(), (margin_col > 0).cast("int")),
        "probability_0": F.lit(1.0) - p1,
        "probability_1": p1,
    }


def feature_vector(model: dict, columns: dict[str, Column] | None = None) -> Column:
    """The model's input as an array in manifest order, 0 for names no job computes."""
    columns = columns or {}
    return F.array(
        *[
            (columns.get(n, F.col(n)) if n in KNOWN_FEATURES else F.lit(0.0)).cast("double")
            for n in model["features"]
        ]
    )


# ---------------------------------------------------------------- storage

def to_frame(spark: SparkSession, models: list[dict]) -> DataFrame:
    rows = [tuple(m.get(c) for c in MODEL_COLUMNS) for m in models]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def save(models: DataFrame, path: str, check: bool = True) -> None:
    """Write registry rows (manifest, weights and momentum kind together), replacing an older copy.

    With ``check``, a row whose weights do not match its features fails the save.
    """
    if check and not models.where(F.size("weights") != F.size("features")).isEmpty():
        raise CorruptModelError("refusing to save a model whose weights do not match its features")
    models.select(*MODEL_COLUMNS).coalesce(1).write.mode("overwrite").parquet(path)


def load(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


# ---------------------------------------------------------------- fitting

def _softplus(m: Column) -> Column:
    return F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m)))


def _step_sums(x: list[Column], y: Column, m: Column) -> list[Column]:
    """loss, gradient and upper-triangle Hessian sums for one Newton step (intercept last)."""
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
    r = p - y
    s = p * (F.lit(1.0) - p)
    xs = x + [F.lit(1.0)]
    d = len(xs)
    out = [F.sum(_softplus(m) - y * m).alias("loss")]
    out += [F.sum(r * xs[j]).alias(f"g{j}") for j in range(d)]
    out += [F.sum(s * xs[i] * xs[j]).alias(f"h{i}_{j}") for i in range(d) for j in range(i, d)]
    return out


def _newton(w, prev_w, prev_obj, sums: dict, k: int, tol: float):
    """One damped Newton step from ``w`` given the aggregated sums; returns (w, prev_w, obj, done)."""
    d = k + 1
    obj = sums["loss"] + 0.5 * float(np.dot(w[:k], w[:k]))
    if prev_obj is not None and obj > prev_obj + 1e-12 * abs(prev_obj):
        # the last step went uphill: halve it and look again
        return (w + prev_w) / 2.0, prev_w, prev_obj, False
    g = np.array([sums[f"g{j}"] for j in range(d)], dtype=float)
    g[:k] += w[:k]
    h = np.empty((d, d))
    for i in range(d):
        for j in range(i, d):
            h[i, j] = h[j, i] = sums[f"h{i}_{j}"]
    h[np.arange(k), np.arange(k)] += 1.0
    scale = 1.0 / np.sqrt(np.maximum(np.diag(h), 1e-300))
    hs = h * scale[:, None] * scale[None, :]
    try:
        step = scale * np.linalg.solve(hs, g * scale)
    except np.linalg.LinAlgError:
        step = scale * np.linalg.lstsq(hs, g * scale, rcond=None)[0]
    decrement = float(np.dot(g, step))
    done = decrement / 2.0 <= tol * max(1.0, abs(obj))
    return w - step, w, obj, done


def share_size(n: Column, share: float = C.TEST_SHARE) -> Column:
    """``ceil(share * n)`` in exact integer arithmetic."""
    fr = Fraction(share).limit_denominator(10_000)
    return ((n * F.lit(fr.numerator) + F.lit(fr.denominator - 1)) / F.lit(fr.denominator)).cast("long")


def fit_logistic(
    df: DataFrame,
    features: list[str],
    label: str = "Target",
    max_iter: int = 60,
    tol: float = 1e-13,
    start: np.ndarray | None = None,
) -> tuple[np.ndarray, float, int]:
    """Fit one penalised logistic model on all rows; returns (weights, intercept, iterations).

    ``start`` has the weights and intercept to begin at, such as those of an earlier fit.
    Fails with :class:`OneClassError` when the rows hold a single class.
    """
    k = len(features)
    data = df.select(*[F.col(f).cast("double").alias(f"x{j}") for j, f in enumerate(features)],
                     F.col(label).cast("double").alias("y")).persist()
    try:
        w = np.zeros(k + 1) if start is None else np.asarray(start, dtype=float)
        prev_w, prev_obj = w, None
        x = [F.col(f"x{j}") for j in range(k)]
        for it in range(1, max_iter + 1):
            m = F.lit(float(w[k]))
            for j in range(k):
                m = m + F.lit(float(w[j])) * x[j]
            extra = [F.count(F.lit(1)).alias("_n"), F.sum("y").alias("_n1")] if it == 1 else []
            sums = data.agg(*_step_sums(x, F.col("y"), m), *extra).first().asDict()
            if it == 1:
                n, n1 = sums["_n"], sums["_n1"] or 0
                if n == 0 or n1 == 0 or n1 == n:
                    raise OneClassError(f"training rows hold one class ({n1} of {n} are 1)")
            w, prev_w, prev_obj, done = _newton(w, prev_w, prev_obj, sums, k, tol)
            if done:
                return w[:k], float(w[k]), it
        raise NotConvergedError(f"no minimum within {max_iter} steps")
    finally:
        data.unpersist()


def fit_logistic_mllib(
    df: DataFrame,
    features: list[str],
    label: str = "Target",
    max_iter: int = 500,
    tol: float = 1e-12,
) -> tuple[np.ndarray, float]:
    """The same penalised fit with MLlib's ``LogisticRegression``.

    MLlib minimises ``mean(loss) + regParam/2 * |w|^2``; with ``regParam = 1/n``
    and no standardisation that is the summed objective divided by ``n``, so
    both reach the same weights.  MLlib pins the weight of a constant feature
    to 0, which the Newton fit does not, so the two differ only then.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    data = VectorAssembler(inputCols=features, outputCol="_x").transform(
        df.select(*[F.col(f).cast("double") for f in features], F.col(label).cast("double").alias("_y"))
    )
    counts = data.agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("n1")).first()
    n, n1 = counts["n"], counts["n1"] or 0
    if n == 0 or n1 == 0 or n1 == n:
        raise OneClassError(f"training rows hold one class ({n1} of {n} are 1)")
    lr = LogisticRegression(featuresCol="_x", labelCol="_y", regParam=1.0 / n, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    fitted = lr.fit(data)
    return np.asarray(fitted.coefficients.toArray()), float(fitted.intercept)


def _local_fit(keys: list[str], k: int, max_iter: int, tol: float, schema: T.StructType):
    """A pandas function fitting one key's rows with the same Newton steps as the distributed fit."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        X = pdf[[f"x{j}" for j in range(k)]].to_numpy(dtype=float)
        y = pdf["y"].to_numpy(dtype=float)
        A = np.hstack([X, np.ones((len(y), 1))])
        w = np.zeros(k + 1)
        prev_w, prev_obj = w, None
        for _ in range(max_iter):
            m = A @ w
            p = 1.0 / (1.0 + np.exp(-m))
            s = p * (1.0 - p)
            sums = {"loss": float(np.sum(np.logaddexp(0.0, m) - y * m))}
            g = A.T @ (p - y)
            h = A.T @ (A * s[:, None])
            for i in range(k + 1):
                sums[f"g{i}"] = float(g[i])
                for j in range(i, k + 1):
                    sums[f"h{i}_{j}"] = float(h[i, j])
            w, prev_w, prev_obj, done = _newton(w, prev_w, prev_obj, sums, k, tol)
            if done:
                break
        else:
            raise NotConvergedError(f"no minimum within {max_iter} steps for {pdf[keys].iloc[0].to_dict()}")
        row = {c: pdf[c].iloc[0] for c in keys}
        row.update({"weights": [float(v) for v in w[:k]], "intercept": float(w[k])})
        return pd.DataFrame([row], columns=schema.fieldNames())

    return fit


def fit_logistic_by_key(
    df: DataFrame,
    keys: list[str],
    features: list[str],
    label: str = "Target",
    max_iter: int = 60,
    tol: float = 1e-13,
    local_rows: int = 1_000_000,
    broadcast_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Fit one penalised logistic model per key; keys whose rows hold one class are left out.

    Returns one row per fitted key with ``weights`` (manifest order) and
    ``intercept``.  A key with at most ``local_rows`` training rows is fitted
    in one pass: its rows meet in one task and run the Newton steps there.
    Larger (hot) keys are fitted by distributed Newton steps whose sums are
    Spark aggregates, so no task ever holds more than ``local_rows`` rows of
    one key.  Both paths minimise the same objective with the same steps.
    The result (one small row per key) is checkpointed to shared storage.
    """
    from .. import config as CFG

    # ship this module's code with the pandas functions, so Python workers
    # need not have the package installed
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    CFG.shared_dir(df.sparkSession)
    k = len(features)
    data = df.select(*keys, *[F.col(f).cast("double").alias(f"x{j}") for j, f in enumerate(features)],
                     F.col(label).cast("double").alias("y")).persist()
    try:
        sizes = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("n1"))
        fit_keys = sizes.where((F.col("n1") > 0) & (F.col("n1") < F.col("n"))).persist()
        n_hot = fit_keys.where(F.col("n") > local_rows).count()
        schema = T.StructType([data.schema[c] for c in keys] + [
            T.StructField("weights", T.ArrayType(T.DoubleType())), T.StructField("intercept", T.DoubleType())])
        small = fit_keys.where(F.col("n") <= local_rows).select(*keys)
        result = (
            data.join(small, keys, "left_semi")
            .groupBy(*keys)
            .applyInPandas(_local_fit(keys, k, max_iter, tol, schema), schema)
        )
        if n_hot:
            hot = data.join(fit_keys.where(F.col("n") > local_rows).select(*keys), keys, "left_semi")
            result = result.unionByName(_fit_by_key_distributed(hot, keys, k, max_iter, tol, broadcast_bytes))
        result = result.checkpoint()
        fit_keys.unpersist()
        return result
    finally:
        data.unpersist()


def _fit_by_key_distributed(
    data: DataFrame,
    keys: list[str],
    k: int,
    max_iter: int,
    tol: float,
    broadcast_bytes: int,
) -> DataFrame:
    """Distributed Newton fits for keys too large for one task (rows: keys, ``x0..``, ``y``).

    The per-key state is one small row per key; it is joined to the training
    rows by broadcast while its estimated size (key count times row width)
    stays under ``broadcast_bytes``, else by a shuffle join.  Each step's
    state is cached and every few steps checkpointed to shared storage.
    """
    d = k + 1
    classes = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("n1"))
    state = (
        classes.where((F.col("n1") > 0) & (F.col("n1") < F.col("n")))
        .select(*keys, F.array_repeat(F.lit(0.0), d).alias("w"),
                F.array_repeat(F.lit(0.0), d).alias("prev_w"),
                F.lit(None).cast("double").alias("prev_obj"), F.lit(False).alias("done"))
        .persist()
    )
    n_keys = state.count()
    if n_keys == 0:
        return state.select(*keys, F.col("w").alias("weights"), F.lit(0.0).alias("intercept")).where(F.lit(False))
    x = [F.col(f"x{j}") for j in range(k)]
    state_schema = state.schema
    # key text plus two weight arrays, an objective and a flag, with row overhead
    row_bytes = 64 * len(keys) + 2 * 8 * d + 64

    def step(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                w = np.asarray(rec["w"], dtype=float)
                if rec["done"]:
                    out.append({**{c: rec[c] for c in keys}, "w": w.tolist(), "prev_w": rec["prev_w"],
                                "prev_obj": rec["prev_obj"], "done": True})
                    continue
                prev_obj = None if rec["prev_obj"] is None or pd.isna(rec["prev_obj"]) else rec["prev_obj"]
                nw, pw, obj, done = _newton(w, np.asarray(rec["prev_w"], dtype=float), prev_obj, rec, k, tol)
                out.append({**{c: rec[c] for c in keys}, "w": nw.tolist(), "prev_w": pw.tolist(),
                            "prev_obj": obj, "done": bool(done)})
            yield pd.DataFrame(out, columns=state_schema.fieldNames())

    held = [state]
    for it in range(1, max_iter + 1):
        side = F.broadcast(state) if n_keys * row_bytes <= broadcast_bytes else state
        joined = data.join(side.where(~F.col("done")), keys)
        m = F.col("w")[k]
        for j in range(k):
            m = m + F.col("w")[j] * x[j]
        # each key's state rides along in the aggregate, so no join back is needed
        carried = [F.first(c).alias(c) for c in ("w", "prev_w", "prev_obj", "done")]
        sums = joined.groupBy(*keys).agg(*carried, *_step_sums(x, F.col("y"), m))
        stepped = sums.mapInPandas(step, state_schema)
        state = stepped.unionByName(state.where(F.col("done"))).persist()
        held.append(state)
        active = state.where(~F.col("done")).count()
        if active == 0 or it % CHECKPOINT_EVERY == 0 or it == max_iter:
            # cut lineage on shared storage, written from the cached step
            state = state.checkpoint()
            for h in held:
                h.unpersist()
            held = []
        if active == 0:
            break
    else:
        raise NotConvergedError(f"no minimum within {max_iter} steps for {active} keys")
    return state.select(
        *keys,
        F.slice(F.col("w"), 1, k).alias("weights"),
        F.col("w")[k].alias("intercept"),
    )
