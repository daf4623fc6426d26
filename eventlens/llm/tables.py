"""Steps of a job kept as tables in the shared folder, groups of linked rows, and a filter ahead of joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, step: str) -> DataFrame:
    """`df` written as Parquet to the shared folder and read again: what follows neither works
    it out twice nor depends on the executors that made it. The shuffle files behind it have
    then served their purpose and are cleaned up."""
    spark = df.sparkSession
    path, before = f"{run_dir(spark, step)}/rows", spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in `links` (a, b), where a component is the smallest id that
    can be reached.

    Each step points every id at the smallest one among its neighbours (large stars, then
    small stars), until each component is one star around its smallest id. No step makes
    more links than it was given, and none gathers the neighbours of an id.
    """
    edges = stored(_directed(links), "links")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = _directed(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stored(_directed(small), "links")
    centers = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stored(edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(centers), "components")


def _are_stars(edges: DataFrame) -> bool:
    """Whether each id has one link to a smaller id, which has none, or only links to larger ones."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    roles = ends.groupBy("id").agg((F.sum("up") + F.max("down")).alias("roles"))
    return (roles.agg(F.max("roles")).first()[0] or 0) <= 1


def _directed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger id `a` to the smaller id `b`."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def possibly_in(rows: DataFrame, ids: DataFrame, key: str, n: int) -> DataFrame:
    """The `rows` whose `key` is in `ids`, and about one in thirty of the others.

    That spares a join with the `n` ids from moving most rows that it would drop. The ids are sent
    to all tasks as bitmaps in which each id sets three bits, by hashes. They have eight bits for each
    id and 16 MB at most; beyond that, more of the other rows stay.
    """
    bitmaps = min(max(1, -(-n // 4096)), 4096)
    number = F.pmod(F.xxhash64(key), F.lit(bitmaps))
    bits = [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(1 << 15)) for i in range(3)]
    placed = ids.select(number.alias("_bitmap"), F.explode(F.array(*bits)).alias("bit"))
    placed = placed.groupBy("_bitmap").agg(F.bitmap_construct_agg("bit").alias("_bits"))

    def held(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1

    found = rows.join(F.broadcast(placed), (number == F.col("_bitmap")) & held(bits[0]) & held(bits[1]) & held(bits[2]))
    return found.select(rows.columns)
