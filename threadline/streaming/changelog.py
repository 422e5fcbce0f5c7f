"""A keyed changelog: the sink of streaming aggregates run in update mode.

Each micro-batch of an update-mode aggregate carries the current value of
every key it touched. `write_batch` stores that batch under its batch id,
replacing any earlier attempt of the same id, so a batch replayed after a
restart is written once. `current` resolves the newest value per key across
batches with a partial aggregate, so it scales with the number of keys, not
with a single task.

Every `compact_every` batches the current values are folded into a base
(`_base/upto=<batch id>`); reads then take the newest base plus only the
batches after it (a partition filter on the batch id skips the older
folders), so the cost of a read stays bounded however long the stream runs.
A base is derived data: rewriting it after a replay gives the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

BATCH_COLUMN = "_batch"


class KeyedChangelog:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], compact_every: int | None = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.compact_every = compact_every

    @property
    def _base_root(self) -> str:
        return f"{self.root}_base"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Stores one micro-batch; a replay of the same batch id overwrites its earlier attempt."""
        batch.write.mode("overwrite").parquet(f"{self.root}/{BATCH_COLUMN}={batch_id:012d}")
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def _newest_base(self) -> int | None:
        try:
            row = self.spark.read.parquet(self._base_root).agg(F.max("upto")).first()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        return row[0]

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c != BATCH_COLUMN]
        return (rows.groupBy(*self.keys)
                .agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
                .select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values]))

    def current(self) -> DataFrame:
        """The newest stored value of every key."""
        rows = self.spark.read.parquet(self.root)
        upto = self._newest_base()
        if upto is None:
            return self._latest(rows)
        base = (self.spark.read.parquet(self._base_root).where(F.col("upto") == upto)
                .drop("upto").withColumn(BATCH_COLUMN, F.lit(upto).cast(rows.schema[BATCH_COLUMN].dataType)))
        later = rows.where(F.col(BATCH_COLUMN) > upto)
        return self._latest(base.unionByName(later.select(*base.columns)))

    def compact(self, upto: int) -> None:
        """Folds every batch up to `upto` into a base that later reads start from."""
        rows = self.spark.read.parquet(self.root).where(F.col(BATCH_COLUMN) <= upto)
        previous = self._newest_base()
        if previous is not None:
            base = (self.spark.read.parquet(self._base_root).where(F.col("upto") == previous).drop("upto")
                    .withColumn(BATCH_COLUMN, F.lit(previous).cast(rows.schema[BATCH_COLUMN].dataType)))
            rows = base.unionByName(rows.where(F.col(BATCH_COLUMN) > previous).select(*base.columns))
        self._latest(rows).write.mode("overwrite").parquet(f"{self._base_root}/upto={upto:012d}")
