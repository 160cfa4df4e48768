"""Mix sources to target weights that change during training.

Every source has a weight schedule, a straight line from its weight at the start of training to
its weight at the end. The integral of the schedule sets how many words the mix takes from the
source, and inverting it turns the words taken so far into a position in training: a document is
due when its source's cumulative demand reaches it. Sorting by position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gelsift.session import stored
from gelsift.sources.tables import read_table

MAX_REPEATS = 3
#: Rows of one source that are put in order by one window.
ROWS_PER_BUCKET = 4096
#: Shortest documents of a bucket that are kept back to fill what others leave of a target.
FILLERS = 32


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_schedules(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Schedules that give sources, in code point order with null last, ``weights`` in turn.

    The weight of every other source rises from half to one and a half times its mean during
    training; that of the rest falls likewise.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    rising = place % 2 == 0
    return sources.select("source").distinct().select(
        "source",
        (weight * F.when(rising, 0.5).otherwise(1.5)).alias("start"),
        (weight * F.when(rising, 1.5).otherwise(0.5)).alias("end"),
    )


def source_targets(sizes: DataFrame, schedules: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source; ``sizes`` has source, rows and source_size.

    ``share`` of all words is dealt out by the integrals of the schedules. No target exceeds
    ``max_repeats`` times its source; what is cut off is dealt out again among the others. In
    order of limit over weight, the capped sources are a prefix, so one pass finds the level at
    which the rest is filled. Sources without a schedule, or of weight zero, get nothing.
    """
    by = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    total, whole = by.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    weighed = (
        sizes.alias("n")
        .join(schedules.alias("s"), F.col("n.source").eqNullSafe(F.col("s.source")), "left")
        .select("n.*", "start", "end", ((F.col("start") + F.col("end")) / 2).alias("weight"))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("budget", F.sum("source_size").over(whole) * F.lit(float(share)))
    )
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(total), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(total), F.lit(0.0))
    )
    used = weighed.where("weight > 0").withColumn("level", level)
    # The level rises up to the first source that isn't capped; that one's level holds for all
    # after it. Among equal ratios the first has the highest level.
    open_ = F.struct(F.col("limit") / F.col("weight"), (-F.col("level")).alias("below"))
    filled = -F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), open_)).over(whole)["below"]
    target = F.least("limit", F.coalesce(filled * F.col("weight"), F.col("limit")))
    used = used.withColumn("target", target)
    unused = weighed.where("weight is null or weight <= 0").withColumn("target", F.lit(0.0))
    columns = ["source", "rows", "source_size", "start", "end", "target"]
    return used.select(columns).unionByName(unused.select(columns))


def _chosen(sizes: str, room: str) -> Column:
    """Take documents in random order, each if it fits into what is left of ``room`` words.

    The shortest come last, to fill the rest. ``sizes`` is an array of (size, draw, n) with ``n``
    equal rows each, ascending. Returns how many of them are taken, by draw and size.
    """
    others = F.slice(sizes, FILLERS + 1, F.size(sizes))
    others = F.array_sort(others, lambda a, b: F.when(a["draw"] < b["draw"], -1).when(a["draw"] > b["draw"], 1).otherwise(0))
    in_turn = F.concat(others, F.reverse(F.slice(sizes, 1, FILLERS)))

    def take(done: Column, part: Column) -> Column:
        fits = F.when(part["size"] > 0, F.least(part["n"], F.floor(done["room"] / part["size"]))).otherwise(part["n"])
        key = F.struct(part["draw"].alias("draw"), part["size"].alias("size")).alias("key")
        return F.struct(
            (done["room"] - fits * part["size"]).alias("room"),
            F.concat(done["taken"], F.array(F.struct(key, fits.alias("n")))).alias("taken"),
        )

    none = F.array().cast("array<struct<key:struct<draw:bigint,size:bigint>,n:bigint>>")
    filled = F.aggregate(in_turn, F.struct(F.col(room).alias("room"), none.alias("taken")), take)
    return F.map_from_entries(filled["taken"])


def training_mix(
    docs: DataFrame,
    schedules: DataFrame | None = None,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 17,
    size: Column | None = None,
) -> DataFrame:
    """Decide how often, and when in training, each document is taken.

    ``docs`` needs ``doc_id``, ``source`` and ``text`` (or ``size``, the column of word counts).
    ``schedules`` has source, start and end; by default sources weigh 1, 2, 3, repeating. Returns
    one row per document: ``doc`` (a struct of all its columns), size, source_size, target and
    ``positions``, an array with the place from 0 to 1 of every time it is taken.

    A source is passed over in a fixed random order, again and again, until its target is met.
    Where the last pass ends, documents that no longer fit are skipped and short ones fill the rest, so
    a source misses its target by less than a short document. A null source is a source of its own.
    A null or empty text has no words, and is taken as often as its neighbours in that order.
    Repeated rows count each for themselves. The same rows give the same mix.

    Running totals are exact without a task that holds a whole source: rows are dealt into small
    buckets that follow the random order, and only the buckets' sums are added up over a source.
    """
    size = word_count("text") if size is None else size
    draw = F.xxhash64("doc_id", F.lit(seed))
    rows = docs.select(F.struct("*").alias("doc"), F.col("source"), size.alias("size"), draw.alias("draw"))
    slim = rows.select("source", "size", "draw")
    sizes = slim.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("source_size"))
    sizes = stored(sizes, "source-sizes")
    plan = stored(
        source_targets(sizes, cyclic_schedules(sizes) if schedules is None else schedules, share, max_repeats),
        "source-targets",
    )

    def in_buckets(part: DataFrame) -> DataFrame:
        buckets = F.ceil(F.col("rows") / ROWS_PER_BUCKET)
        bucket = F.floor((F.col("draw") / F.lit(2.0**64) + 0.5) * buckets)
        of = plan.select(F.col("source").alias("of_source"), "rows")
        return part.join(F.broadcast(of) if small else of, F.col("source").eqNullSafe(F.col("of_source"))).select(
            part["*"], F.least(bucket, buckets - 1).alias("bucket")
        )

    small = sizes.count() <= 100_000
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    alike = in_buckets(slim).groupBy("source", "bucket", "draw", "size").agg(F.count(F.lit(1)).alias("n"))
    alike = stored(alike, "bucket-rows")
    sums = alike.groupBy("source", "bucket").agg(F.sum(F.col("size") * F.col("n")).alias("words"))
    sums = sums.withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0))).alias("b")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    room = F.round(F.col("target") - F.col("passes") * F.col("source_size") - F.col("offset")).cast("long")
    offsets = stored(
        sums.join(plan.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source")))
        .withColumn("passes", passes.cast("int"))
        .withColumn("room", room)
        .select(
            F.col("b.source").alias("at_source"), F.col("b.bucket").alias("at_bucket"), "offset", "source_size",
            "start", "end", "target", "passes", "room", (F.col("room") >= F.col("words")).alias("whole"),
        ),
        "bucket-offsets",
    )
    # Only the one bucket of a source in which its last pass ends is looked at row by row.
    ends = offsets.where("room > 0 and not whole").select("at_source", "at_bucket", "room")
    ends = alike.join(ends, F.col("source").eqNullSafe(F.col("at_source")) & (F.col("bucket") == F.col("at_bucket")))
    ends = ends.groupBy("source", "bucket").agg(
        F.sort_array(F.collect_list(F.struct("size", "draw", "n"))).alias("sizes"), F.first("room").alias("room")
    )
    ends = ends.select(F.col("source").alias("end_source"), F.col("bucket").alias("end_bucket"), _chosen("sizes", "room").alias("chosen"))
    at_end = F.col("at_source").eqNullSafe(F.col("end_source")) & (F.col("at_bucket") == F.col("end_bucket"))
    places = stored(offsets.join(ends, at_end, "left").drop("end_source", "end_bucket", "room"), "bucket-places")
    inside = Window.partitionBy("source", "bucket").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    nth = F.row_number().over(Window.partitionBy("source", "bucket", "draw", "size").orderBy("draw"))
    before = F.coalesce(F.sum("size").over(inside), F.lit(0))
    placed = in_buckets(rows).withColumn("before", before).withColumn("nth", nth).join(
        places, F.col("source").eqNullSafe(F.col("at_source")) & (F.col("bucket") == F.col("at_bucket"))
    )
    middle = F.col("offset") + F.col("before") + F.col("size") / 2
    again = (F.col("target") > 0) & (F.col("whole") | F.coalesce(F.col("nth") <= F.element_at("chosen", F.struct("draw", "size")), F.lit(False)))

    def position(turn: Column) -> Column:
        """Invert start * t + (end - start) * t^2 / 2 = the part of the demand that is met."""
        met = F.least(turn * F.col("source_size") + middle, "target") / F.col("target") * (F.col("start") + F.col("end")) / 2
        root = F.sqrt(F.col("start") ** 2 + 2 * (F.col("end") - F.col("start")) * met)
        return F.when(met > 0, 2 * met / (F.col("start") + root)).otherwise(0.0)

    turns = F.filter(
        F.array(*[F.lit(float(i)) for i in range(max_repeats)]),
        lambda turn: (turn < F.col("passes")) | ((turn == F.col("passes")) & again),
    )
    return placed.select("doc", "size", "source_size", "target", F.transform(turns, position).alias("positions"))


def mixed_documents(docs: DataFrame, position: str | None = None, **options) -> DataFrame:
    """The documents in training order, each as often as the mix takes it; options as for ``training_mix``.

    Tables that are written and read again keep no order of rows. ``position`` names a column to
    add with each row's place in training, from 0 to 1, for steps that need the order later.
    """
    taken = training_mix(docs, **options).select("doc", F.explode("positions").alias("position"))
    order = ["position", "doc.doc_id"]
    place = [F.col("position").alias(position)] if position else []
    return taken.repartitionByRange(*order).sortWithinPartitions(*order).select("doc.*", *place)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the default mix takes from every row of ``documents``, in the order of first use.

    ``positions`` has the place in training, from 0 to 1, of every time that a document is taken.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mix = training_mix(stored(docs, "document-sizes"), size=F.col("size"))
    taken = (F.size("positions") * F.col("size")).cast("long")
    rows = mix.select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"), "positions")
    return rows.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
