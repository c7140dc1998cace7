"""Names, defaults and shared-storage helpers used across the package."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

# Date that separates the training history from the live side (UTC midnight).
CUT_DATE = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)

# Feature names in the order the direction models expect them by default.
FEATURES = ["SMA_5", "SMA_20", "Momentum_5", "Volume_SMA_20"]

# Window lengths (rows, not days) behind the features.
SHORT_WINDOW = 5
LONG_WINDOW = 20
MOMENTUM_LAG = 5

# Share of each series held out for testing, and the default shuffle seed.
TEST_SHARE = 0.2
SEED = 42

# Momentum kinds a saved model may declare.
MOMENTUM_KINDS = ("difference", "ratio")

# Prepared quote columns, in table order.
QUOTE_COLUMNS = ["Symbol", "Date", "Price", "Open", "High", "Low", "Volume", "Change_Pct"]
PRICE_COLUMNS = ["Price", "Open", "High", "Low"]
DOUBLE_COLUMNS = ["Price", "Open", "High", "Low", "Volume", "Change_Pct"]

# Raw export columns that must be present, in the order failures are reported.
RAW_REQUIRED = ["Date", "Price", "Open", "High", "Low", "Vol", "Change"]

# Quote topic of the live feed.
TOPIC = "quotes.live"


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or land intermediate tables write below it.  The
    setting is read from the session; nothing here invents a local folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        # no checkpoint folder named: use one below the warehouse, which the
        # cluster's tables already live in and every executor can reach
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints")
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below :func:`shared_dir` for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in shared storage, for steps that would otherwise compute it more than once."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
