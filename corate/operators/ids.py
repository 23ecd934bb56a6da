"""Id dictionaries, encodings and id-set comparisons.

Dense indices are assigned in ascending byte order of the id without a
single-partition window: ids are range-partitioned, ranked inside each range
in parallel, and shifted by the running count of the earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corate.session import stage

USER, ITEM, STARS = "user_id", "business_id", "stars"
KIND_USER, KIND_ITEM = "user", "business"


def _range_count(spark) -> int:
    """Number of ranges: the shuffle partition count, or the default parallelism when that is not a number."""
    setting = spark.conf.get("spark.sql.shuffle.partitions")  # Spark's own number if unset
    return int(setting) if str(setting).isdigit() else max(1, spark.sparkContext.defaultParallelism)


def global_rank(rows: DataFrame, order_cols: list[str], group_cols: tuple[str, ...] = (), rank_col: str = "idx",
                start: int = 0, total_col: str | None = None, n_ranges: int | None = None) -> DataFrame:
    """Attach a dense rank (start, start+1, ...) per group in ascending order of unique ``order_cols``.

    Rows are range-partitioned on (group, order) with sampled boundaries, so
    ranges stay balanced however the keys are distributed (shared prefixes,
    hot groups).  The partitioned rows are staged once so that every range keeps
    its number, ranked within their range in parallel, and shifted by the
    running count of earlier ranges of the group.  The offsets table has one row
    per range and group, so it is broadcast with a proven bound.
    """
    spark = rows.sparkSession
    groups = list(group_cols)
    n = n_ranges or _range_count(spark)
    ranged = rows.repartitionByRange(n, *groups, *order_cols).withColumn("_range", F.spark_partition_id())
    staged = stage(spark, ranged, "ranked")
    counts = staged.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *groups, "_range",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).cast("long").alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*groups)).cast("long").alias("_total"))
    local = staged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*groups, "_range").orderBy(*order_cols)) - 1)
    out = local.join(F.broadcast(offsets), [*groups, "_range"])
    cols = [*rows.columns, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("long").alias(rank_col)]
    if total_col:
        cols.append(F.col("_total").alias(total_col))
    return out.select(*cols)


def running_totals(rows: DataFrame, group_cols: list[str], order_cols: list[str], value_cols: list[str],
                   n_ranges: int | None = None) -> DataFrame:
    """Attach to each row the sums of ``value_cols`` over the earlier rows of its group, as ``<name>_before``.

    ``order_cols`` must be unique within a group.  A group of any size is dealt over ranges, which are summed up in
    parallel.  Only groups that lie in several ranges need sums carried over; two at most begin or end in a range, so
    these sums are broadcast with a proven bound.
    """
    spark = rows.sparkSession
    ranged = rows.repartitionByRange(n_ranges or _range_count(spark), *group_cols, *order_cols)
    staged = stage(spark, ranged.withColumn("_range", F.spark_partition_id()), "ranged")
    sums = staged.groupBy(*group_cols, "_range").agg(*(F.sum(c).alias(c) for c in value_cols))
    group = Window.partitionBy(*group_cols)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(*group_cols, "_range", F.count(F.lit(1)).over(group).alias("_ranges"),
                          *(F.sum(c).over(earlier).alias(f"_carried_{c}") for c in value_cols))
    carried = stage(spark, carried.where("_ranges > 1").drop("_ranges"), "carried_sums")
    before = Window.partitionBy(*group_cols, "_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.select("*", *(F.sum(c).over(before).alias(f"_local_{c}") for c in value_cols))
    out = local.join(F.broadcast(carried), [*group_cols, "_range"], "left")
    none = F.lit(0)
    return out.select(*rows.columns, *((F.coalesce(f"_local_{c}", none) + F.coalesce(f"_carried_{c}", none)).alias(f"{c}_before")
                                       for c in value_cols))


def dense_index(ids: DataFrame, id_col: str, group_cols: tuple[str, ...] = (), idx_col: str = "idx",
                total_col: str | None = None) -> DataFrame:
    """Give each distinct id of ``ids`` an index 0..count-1 (per group) in byte order.

    ``ids`` must hold each (group, id) once.  The result is deterministic for
    the same input, whatever its partitioning.
    """
    return global_rank(ids.select(*group_cols, id_col), [id_col], group_cols, idx_col, 0, total_col)


def kind_ids(ratings: DataFrame) -> DataFrame:
    """(kind, id) rows of a ratings frame, not de-duplicated."""
    return ratings.select(F.lit(KIND_USER).alias("kind"), F.col(USER).alias("id")).unionByName(
        ratings.select(F.lit(KIND_ITEM).alias("kind"), F.col(ITEM).alias("id")))


def id_universe(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Distinct (kind, id) over both frames with flags for where each id occurs."""
    tagged = kind_ids(train).withColumn("in_train", F.lit(True)).withColumn("in_holdout", F.lit(False)).unionByName(
        kind_ids(holdout).withColumn("in_train", F.lit(False)).withColumn("in_holdout", F.lit(True)))
    return tagged.groupBy("kind", "id").agg(F.max("in_train").alias("in_train"), F.max("in_holdout").alias("in_holdout"))


def cold_start_ids(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Ids seen on one side only: side ``train_only`` or ``holdout_only``."""
    u = id_universe(train, holdout)
    return u.where(F.col("in_train") != F.col("in_holdout")).select(
        "kind", F.when(F.col("in_train"), F.lit("train_only")).otherwise(F.lit("holdout_only")).alias("side"), "id")


def id_dictionary(train: DataFrame, holdout: DataFrame | None = None) -> DataFrame:
    """(kind, id, idx): a dense byte-order index per kind over the ids of both frames."""
    ids = kind_ids(train) if holdout is None else kind_ids(train).unionByName(kind_ids(holdout))
    return dense_index(ids.distinct(), "id", ("kind",))


def _side(dictionary: DataFrame, kind: str, id_name: str, idx_name: str) -> DataFrame:
    return dictionary.where(F.col("kind") == kind).select(F.col("id").alias(id_name), F.col("idx").alias(idx_name))


def encode_ratings(ratings: DataFrame, dictionary: DataFrame, keep: tuple[str, ...] = (STARS,)) -> DataFrame:
    """Attach user_idx and business_idx to each rating (inner joins on the ids)."""
    users = _side(dictionary, KIND_USER, USER, "user_idx")
    items = _side(dictionary, KIND_ITEM, ITEM, "business_idx")
    return ratings.join(users, USER).join(items, ITEM).select(USER, ITEM, "user_idx", "business_idx", *keep)


def decode_ids(rows: DataFrame, dictionary: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map user_idx and business_idx back to the original ids."""
    users = _side(dictionary, KIND_USER, USER, "user_idx")
    items = _side(dictionary, KIND_ITEM, ITEM, "business_idx")
    return rows.join(users, "user_idx").join(items, "business_idx").select(
        "user_idx", "business_idx", USER, ITEM, *keep)
