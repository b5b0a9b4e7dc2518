"""Order-dependent building blocks that stay distributed.

* ``number_rows``  -- 1-based position of every row in a total order.  A
  window without ``partitionBy`` would pull the whole table into one task;
  here the rows are range-partitioned on the order, checkpointed (so both
  uses below see identical partitions even if the input order is not
  deterministic), numbered within each partition, and shifted by the sizes
  of the partitions before them (one small row per partition, so that side
  has a proven size bound).
* ``lag_in_groups`` -- the previous value within a key, ordered by a
  column, where one key may hold a large share of all rows.  Rows are
  windowed per (key, order bucket) and the first row of each bucket takes
  the last value of the key's previous bucket from a small summary.
* ``last_in_groups`` -- the same for the last value that is not NULL, however
  many rows back it stands.
* ``follow_links`` -- every node on the chains that start at given nodes, in a
  number of rounds that grows with the logarithm of the longest chain.
* ``top_distinct`` -- top-k rows in an order after collapsing exact copies
  of one key, without shuffling the whole input to remove copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.session import ensure_checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: list, out: str = "n", start=1, num_buckets: int | None = None) -> DataFrame:
    """Add ``out`` = start + 0-based position of the row in ``order`` (which must be total).

    ``start`` is an int, a Column, or a one-row DataFrame with a column ``_start``.
    """
    # Range bounds come from sampling the input; materialise the partitioned rows once so the
    # partition sizes and the positions are taken from the very same partitions.  Without an
    # explicit count, adaptive execution may merge adjacent small ranges, which keeps their order.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(num_buckets, *order) if num_buckets else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order).checkpoint()
    tagged = (ranged.withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), _POS_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    if isinstance(start, DataFrame):
        numbered = numbered.crossJoin(F.broadcast(start.select("_start")))
        base = F.col("_start")
    else:
        base = start if isinstance(start, Column) else F.lit(start)
    numbered = numbered.withColumn(out, (base + F.col("_offset") + F.col("_pos")).cast("long"))
    return numbered.drop("_mid", "_part", "_pos", "_offset", "_start")


def next_id_after(df: DataFrame, id_col: str) -> DataFrame:
    """One-row frame ``_start`` = highest id + 1 (1 for an empty table)."""
    return df.agg((F.coalesce(F.max(id_col), F.lit(0)) + F.lit(1)).cast("long").alias("_start"))


def lag_in_groups(df: DataFrame, keys: list[str], order_col: str, value_col: str, out: str,
                  bucket_width: int = 1 << 16) -> DataFrame:
    """``out`` = ``value_col`` of the previous row of the same key in ``order_col`` order (NULL for the first)."""
    bucket = "_lag_bucket"
    data = df.withColumn(bucket, F.floor(F.col(order_col) / F.lit(bucket_width)))
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(order_col)
    local = (data.withColumn("_lag_local", F.lag(value_col).over(in_bucket))
             .withColumn("_lag_first", F.row_number().over(in_bucket) == 1))
    summary = data.groupBy(*keys, bucket).agg(F.max_by(value_col, order_col).alias("_lag_last"))
    summary = summary.select(*keys, bucket, F.lag("_lag_last").over(
        Window.partitionBy(*keys).orderBy(bucket)).alias("_lag_carry"))
    joined = local.join(summary, [*keys, bucket], "left")
    return (joined.withColumn(out, F.when(F.col("_lag_first"), F.col("_lag_carry")).otherwise(F.col("_lag_local")))
            .drop(bucket, "_lag_local", "_lag_first", "_lag_carry"))


def last_in_groups(df: DataFrame, keys: list[str], order_col: str, value_col: str, out: str,
                   bucket_width: int = 1 << 16) -> DataFrame:
    """``out`` = the last non-NULL ``value_col`` of earlier rows of the same key in ``order_col`` order."""
    bucket = "_last_bucket"
    earlier = (Window.unboundedPreceding, -1)
    data = df.withColumn(bucket, F.floor(F.col(order_col) / F.lit(bucket_width)))
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(order_col).rowsBetween(*earlier)
    local = data.withColumn("_last_local", F.last(value_col, ignorenulls=True).over(in_bucket))
    summary = data.where(F.col(value_col).isNotNull()).groupBy(*keys, bucket).agg(
        F.max_by(value_col, order_col).alias("_last_value"))
    # buckets without a value take part too, as they need what earlier ones hold
    summary = data.select(*keys, bucket).distinct().join(summary, [*keys, bucket], "left").select(
        *keys, bucket, F.last("_last_value", ignorenulls=True).over(
            Window.partitionBy(*keys).orderBy(bucket).rowsBetween(*earlier)).alias("_last_carry"))
    return (local.join(summary, [*keys, bucket], "left")
            .withColumn(out, F.coalesce("_last_local", "_last_carry")).drop(bucket, "_last_local", "_last_carry"))


def follow_links(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Every node reached from ``starts`` (``node``) along ``links`` (``node``, ``next``), starts included.

    A node has one link at most and chains do not run in circles. Each round doubles how far
    the links reach and how much of every chain is known.
    """
    reached, jumps = starts.select("node").distinct().checkpoint(), links.select("node", "next").checkpoint()
    while True:
        further = reached.join(jumps, "node").select(F.col("next").alias("node")).checkpoint()
        if further.isEmpty():
            return reached
        reached = reached.union(further).distinct().checkpoint()
        onward = jumps.select(F.col("node").alias("next"), F.col("next").alias("_onward"))
        jumps = jumps.join(onward, "next").select("node", F.col("_onward").alias("next")).checkpoint()


def top_distinct(df: DataFrame, key: str, order: list, k: int) -> DataFrame:
    """The k first rows in ``order`` after keeping one row per ``key`` (copies are identical rows).

    Copies sort next to each other, so the answer lies in the first m raw rows
    once those hold k distinct keys; m starts at 2k and grows until they do or
    the input is exhausted.  Each round is a distributed top-m, never a full sort.
    """
    if k <= 0:
        return df.limit(0)
    m = max(2 * k, k + 16)
    while True:
        top = df.orderBy(*order).limit(m)
        counts = top.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")).first()
        if counts["keys"] >= k or counts["rows"] < m:
            return top.dropDuplicates([key]).orderBy(*order).limit(k)
        m *= 4


def rank_column(df: DataFrame, order: list, out: str = "rank", num_buckets: int | None = None,
                as_int: bool = False) -> DataFrame:
    """1-based rank in a total order, computed with ``number_rows``."""
    ranked = number_rows(df, order, out=out, start=1, num_buckets=num_buckets)
    if as_int:
        ranked = ranked.withColumn(out, F.col(out).cast("int"))
    return ranked


def small_rank(df: DataFrame, order: list, out: str = "rank", as_int: bool = True) -> DataFrame:
    """Rank over a result that is small by construction (k rows, one row per category)."""
    col = F.row_number().over(Window.orderBy(*order))
    return df.withColumn(out, col.cast("int") if as_int else col.cast("long"))
