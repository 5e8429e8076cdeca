"""Building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograde.session import write_once

# The fixed dimension tables (plants, facilities, inspectors, defect types)
# hold hundreds of rows; a side is broadcast only when a bounded count proves
# it is below this many rows, otherwise Spark plans a shuffle join.
BROADCAST_MAX_ROWS = 200_000
# Items of long lists that one task gives out, about.
ITEMS_PER_TASK = 1 << 24
ROWS_PER_TASK = 100_000


def is_live(col: str = "is_deleted") -> Column:
    """Rows whose soft-delete flag is false; a null flag is not known to be live."""
    return F.col(col) == F.lit(False)


def live(df: DataFrame, col: str = "is_deleted") -> DataFrame:
    return df.where(is_live(col))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after a bounded count shows the side is small.

    ``limit(max_rows + 1).count()`` stops reading as soon as the bound is
    passed, so the check costs little even on a large input; a side over the
    bound is returned unhinted and joined by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_join(large: DataFrame, small: DataFrame, on: list[str], by: str, how: str = "inner") -> DataFrame:
    """Join a table in which single keys may hold a large share of all rows.

    A key with more rows than an average task gets is dealt over several
    tasks by a hash of ``by``; its rows of ``small`` (few for each key) are
    repeated for each of them. The result isn't partitioned by ``on`` alone,
    so an aggregation that follows is done in two steps, the first one where
    the rows are. ``large`` is read twice and should be a written table.
    """
    tasks = int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = large.count()
    sizes = large.dropna(subset=on).groupBy(*on).agg(F.ceil(F.count("*") * tasks / max(1, rows)).alias("__parts"))
    # Fewer keys than tasks hold more than a task's share.
    hot = sizes.where(F.col("__parts") > 1)
    return _dealt_join(large, small, on, by, how, hot.collect(), hot.schema)


def spread_join_by_sketch(large: DataFrame, small: DataFrame, on: str, by: str, keys: DataFrame) -> DataFrame:
    """Like :func:`spread_join`, for rows that are costly to compute twice.

    Large keys are estimated by a sketch of ``keys``, a table with about the
    same shares of ``on``. The estimate decides only how rows are dealt.
    """
    tasks = int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top = F.expr(f"approx_top_k({on}, {min(tasks, 1000)}, 10000)")
    found = keys.where(F.col(on).isNotNull()).agg(F.count("*").alias("rows"), top.alias("top")).first()
    parts = [(item["item"], -(-item["count"] * tasks // found["rows"])) for item in found["top"] or []]
    hot = [(key, n) for key, n in parts if n > 1]
    return _dealt_join(large, small, [on], by, "inner", hot, f"{on} long, __parts long")


def _dealt_join(large: DataFrame, small: DataFrame, on: list[str], by: str, how: str, hot: list, schema) -> DataFrame:
    """Join with the rows of each key in ``hot`` dealt over its number of ``__parts``."""
    if not hot:
        return large.join(small, on, how)
    hot = large.sparkSession.createDataFrame(hot, schema)
    part = F.coalesce(F.pmod(F.xxhash64(by), F.col("__parts")), F.lit(0))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("__parts", F.lit(1)) - 1))
    dealt = large.join(F.broadcast(hot), on, "left").withColumn("__part", part).drop("__parts")
    repeated = small.join(F.broadcast(hot), on, "left").withColumn("__part", every).drop("__parts")
    return dealt.join(repeated, [*on, "__part"], how).drop("__part")


def with_long_lists(rows: DataFrame, lists: DataFrame, on: str, length: Column, order: list[Column]) -> DataFrame:
    """``rows`` in ``order`` (which must be total), with the columns of ``lists``, which has one row per ``on``.

    Many rows may share a list, and joined rows are never sorted or shuffled:
    the rows are put in order without lists, in ranges. A range gets each
    list it needs once, and its rows meet them in their order. ``length``,
    the number of items of a list, decides how many rows a range has: those
    of long lists get more ranges, without cutting all others as finely.
    """
    rows, lists = write_once(rows, "rows"), write_once(lists, "lists")
    ranged, ranges = _ranges_by_items(rows, lists.select(on, length.alias("__items")), on, order)
    # Ranges that need the same long list get it from several tasks, each serving the ranges of one part.
    # Their number is given, as Spark would put parts together that are small before they are copied.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.floor(F.col("__range") * F.col("__weight") / ITEMS_PER_TASK).alias("__part")
    wanted = ranged.select("__range", on, part).distinct()
    parts = lists.join(wanted.select(on, "__part").distinct(), on).repartition(tasks, on, "__part")
    needed = parts.join(wanted, [on, "__part"]).drop("__part").repartitionById(ranges, "__range")
    # Spark leaves out a sort before a join unless something depends on it, as the rows' places do.
    placed = ranged.drop("__weight").repartitionById(ranges, "__range").sortWithinPartitions(*order)
    placed = placed.withColumn("__place", F.monotonically_increasing_id())
    joined = placed.join(needed.hint("shuffle_hash"), ["__range", on], "left")
    return joined.where(F.col("__place") >= 0).drop("__range", "__place")


def _ranges_by_items(rows: DataFrame, lengths: DataFrame, on: str, order: list[Column]) -> tuple[DataFrame, int]:
    """The rows with ``__range``, ascending in ``order``, and the number of ranges, at least two.

    A row weighs as much as its list has ``__items``, at least a task's share
    for one of ``ROWS_PER_TASK`` rows and at most a whole task. Ranges weigh
    about the same: a row's range follows from the weight of all rows before it.
    """
    from pyspark.sql import Window

    least = max(1, ITEMS_PER_TASK // ROWS_PER_TASK)
    long = bounded_broadcast(lengths.where(F.col("__items") > least))
    weight = F.least(F.lit(ITEMS_PER_TASK), F.coalesce("__items", F.lit(least))).cast("long")
    parts = _ranged(rows.join(long, on, "left").withColumn("__weight", weight).drop("__items"), [], order)
    starts, total = [], 0
    for part in parts.groupBy("__pid").agg(F.sum("__weight").alias("weight")).orderBy("__pid").collect():
        starts.append((part["__pid"], total))
        total += part["weight"]
    starts = rows.sparkSession.createDataFrame(starts, "__pid int, __start long")
    before = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("__start") + F.coalesce(F.sum("__weight").over(before), F.lit(0))
    ranged = parts.join(F.broadcast(starts), "__pid").withColumn("__range", F.floor(place / ITEMS_PER_TASK).cast("int"))
    # Spark would shuffle a single partition again before a join, and so lose its order.
    return write_once(ranged.drop("__pid", "__start"), "ranges"), max(2, 1 + total // ITEMS_PER_TASK)


def unique_by_id(df: DataFrame, key: str = "id", partition_key: str | None = None) -> DataFrame:
    """One row per ``key`` of a table whose rows equal in ``key`` are identical copies.

    Copies are removed as whole-row duplicates, a hash aggregation on all
    columns with a map-side partial step. With ``partition_key`` (a column
    functionally dependent on ``key``, such as a step's inspection id), the
    rows are hash-partitioned on that column first; the de-duplication and
    the following join on it then share that one shuffle.
    """
    if partition_key is None:
        return df.distinct()
    return df.repartition(partition_key).distinct()


def in_plants(df: DataFrame, plants, col: str = "plant_id", tables=None) -> DataFrame:
    """Keep rows whose ``col`` is in the plant scope.

    ``plants`` is None (every plant), an iterable of ids (an ``IN`` list that
    reaches the scan), or a DataFrame with a ``plant_id`` column, such as the
    result of the access gate (a semi join, broadcast when the plant table
    of ``tables`` is proven small, as the scope holds at most one row per plant).
    """
    if plants is None:
        return df
    if isinstance(plants, DataFrame):
        scope = plants.select(F.col("plant_id").alias("__scope_plant")).distinct()
        side = tables.broadcast_if_small(scope, "plant") if tables is not None else bounded_broadcast(scope)
        return df.join(side, F.col(col) == F.col("__scope_plant"), "left_semi")
    ids = list(plants) if isinstance(plants, Iterable) and not isinstance(plants, str) else [plants]
    return df.where(F.col(col).isin(ids))


def is_all(value) -> bool:
    from thermograde.functions.text import ALL_OPTION

    return value is None or value == ALL_OPTION


def _ranged(df: DataFrame, by: list[str], order: list[Column]) -> DataFrame:
    """The rows with ``__pid``, the number of the range of (``by``, ``order``) they fall into.

    Range boundaries come from a sample and may differ when they are computed
    again, so the rows are written once with their numbers.
    """
    by_cols = [F.col(c).asc_nulls_last() for c in by]
    return write_once(df.repartitionByRange(*by_cols, *order).withColumn("__pid", F.spark_partition_id()), "ranged")


def row_numbers(df: DataFrame, by: list[str], order: list[Column], name: str = "row_number") -> DataFrame:
    """1-based numbers per ``by`` group in ``order`` (which must be total), without one task per group.

    Rows are range-partitioned on (``by``, ``order``), so a large group is
    spread over many partitions in order. Each partition numbers its own
    rows; the count of each group in each partition gives, by a running sum
    over the (small) table of partition counts, the offset to add.
    """
    from pyspark.sql import Window

    ranged = _ranged(df, by, order)
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__pid", *by).orderBy(*order))
    )
    counts = local.groupBy("__pid", *by).agg(F.count("*").alias("__n"))
    before = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    keys = ["__pid", *by]
    cond = [local[k].eqNullSafe(offsets[k]) for k in keys]
    joined = local.join(offsets, cond)
    return joined.select(
        local["*"], (local["__local"] + offsets["__off"]).cast("int").alias(name)
    ).drop("__pid", "__local")


def nulls_last_key(*cols: str) -> Column:
    """A struct that sorts like ``cols`` ascending with nulls last (for min/max and sort_array)."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]
    return F.struct(*parts)


def sorted_output(df: DataFrame, order: list[Column], key: str) -> DataFrame:
    """A globally ordered result whose range sampling does not re-run the joins above it.

    A global sort samples its input to choose range boundaries, which
    computes the input twice; hashing the rows on ``key`` first lets the
    sample read the already shuffled rows instead.
    """
    return df.repartition(key).orderBy(*order)


def running_max_before(df: DataFrame, by: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` over the rows before each row of its ``by`` group in ``order``.

    ``order`` must be total. Like :func:`row_numbers`, the rows are
    range-partitioned on (``by``, ``order``), each partition scans its own
    part of a group, and a carry (the largest value of the group in all
    earlier partitions) comes from the small table of per-partition maxima,
    so a group of any size is spread over many tasks.
    """
    from pyspark.sql import Window

    ranged = _ranged(df, by, order)
    local = ranged.withColumn(
        "__local",
        F.max(value).over(
            Window.partitionBy("__pid", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    per_part = local.groupBy("__pid", *by).agg(F.max(value).alias("__pmax"))
    earlier = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.withColumn("__carry", F.max("__pmax").over(earlier)).drop("__pmax")
    keys = ["__pid", *by]
    joined = local.join(carry, [local[k].eqNullSafe(carry[k]) for k in keys])
    return joined.select(
        local["*"], F.greatest(local["__local"], carry["__carry"]).alias(name)
    ).drop("__pid", "__local")


def name_order(df: DataFrame, cols: list[str], collation: str | None = None, then: list[str] | None = None) -> DataFrame:
    """Order ``df`` by ``cols`` ascending (nulls last), then by ``then``.

    Binary order by default; with ``collation`` (for example ``"ru"`` for
    Russian alphabetical order, where Ё follows Е and lower and upper case
    interleave) the names are compared under that collation.
    """
    from pyspark.sql.types import StringType

    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    keys = [
        (F.collate(F.col(c), collation) if collation and c in text else F.col(c)).asc_nulls_last() for c in cols
    ]
    return df.orderBy(*keys, *[F.col(c) for c in (then or [])])
