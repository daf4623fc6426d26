"""A replay-safe table of the latest value per key.

Each write is stored whole under its own version folder and overwrites that folder only,
so writing the same version again (a replayed micro-batch) leaves the table as it was.
Readers take, per key, the row of the highest version. Nothing is rewritten in place, so a
write costs only the rows it changes.

:meth:`UpsertLog.compact` stores the current view as a snapshot and records it in the
``_base`` marker; readers then prune every older version folder from the scan. Writes of
version ``v`` go to folder ``2v + 1`` and the snapshot taken after ``v`` to ``2v + 2``, so a
snapshot never shares a folder with a write, and a write replayed after a snapshot lands
below the base, where its rows are already part of the snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class UpsertLog:
    """Latest row per key under ``path``; ``schema`` (DDL or StructType) shapes the empty
    table returned before anything has been written."""

    def __init__(self, path: str, keys: Sequence[str], schema=None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def write(self, df: DataFrame, version: int) -> None:
        """Store ``df`` (one row per key) as ``version``."""
        df.write.mode("overwrite").parquet(f"{self.path}/version={2 * int(version) + 1}")

    def _base(self, spark: SparkSession) -> int:
        try:
            return int(spark.read.parquet(f"{self.path}/_base").first()["base"])
        except (AnalysisException, TypeError):
            return 0

    def read(self, spark: SparkSession, below: int | None = None) -> DataFrame:
        """The latest row of every key, from version folders below ``below`` if given."""
        try:
            log = spark.read.parquet(self.path)
        except AnalysisException:
            return None if self.schema is None else spark.createDataFrame([], self.schema)
        base = self._base(spark)
        if base:
            log = log.where(F.col("version") >= base)
        if below is not None:
            log = log.where(F.col("version") < below)
        latest = Window.partitionBy(*self.keys).orderBy(F.col("version").desc())
        return log.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r", "version")

    def compact(self, spark: SparkSession, version: int) -> None:
        """Snapshot the current view after ``version`` and prune older versions from reads.

        A replay finds its snapshot done, or writes it anew from the versions below it: it
        never reads the folder that it overwrites."""
        snapshot = 2 * int(version) + 2
        if self._base(spark) >= snapshot:
            return
        current = self.read(spark, below=snapshot)
        if current is None:
            return
        current.write.mode("overwrite").parquet(f"{self.path}/version={snapshot}")
        spark.createDataFrame([(snapshot,)], "base BIGINT").write.mode("overwrite").parquet(f"{self.path}/_base")
