"""Mix sources to target weights by repeating or thinning their documents.

Each source gets a share of all words by its weight, but at most three times
what it has; what a source can't take is shared among the others by weight. The
ratio of a source's target to its size is its repetition rate. A document is
taken floor(rate) times, and once more with a probability equal to the
fraction, drawn from a hash of the document, so that every run takes the same.

The draws of a source are tied together. Its documents lie on a circle as long
as its words, in the order of their hashes, and those that begin on an arc are
taken once more. The arc covers the fraction of the circle and starts at a place
drawn for the source. So each document has the same chance as by itself, while
the words taken differ from the target by about one document at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.columns import free_name, word_count
from shopflow.operators.ranking import number_rows
from shopflow.session import new_run_dir

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# A table with one row per source is broadcast up to this many rows, and joined by shuffle beyond.
_BROADCAST_SOURCES = 10_000
# A source's documents are summed in this many ranges of their hashes (2 ** 16) before single ones are looked at.
_RANGE_BITS = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` over and over. The
    word total is level * weight for every source below its limit, so the level
    rises until no further source meets its limit.
    """
    ranked = number_rows(sizes, [F.col("source").asc_nulls_last()], "position")
    cycle = F.array(*map(F.lit, weights))
    ranked = ranked.withColumn("weight", F.get(cycle, (F.col("position") % len(weights)).cast("int")).cast("double"))
    limit = F.col("source_size") * max_repeats
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, below = 0.0, None
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        row = ranked.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))), F.count(F.when(~full, 1))).first()
        if not row[2] or row[2] == below:
            break
        level, below = (total - (row[0] or 0)) / row[1], row[2]
    return ranked.select("source", "source_size", F.least(limit.cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def extra_arcs(drawn: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add to ``targets`` the hashes between which a source's documents are taken once more: ``first_draw`` up to ``stop_draw``.

    ``drawn`` has a row of source, draw and size for each document. An arc that
    passes the end of the circle ``wraps``; ``extra`` is false where nothing more is taken.
    """
    size, target = F.col("source_size"), F.col("target")
    words = F.when(size > 0, F.round(target - F.floor(target / size) * size)).otherwise(0).cast("long")
    start = F.when(size > 0, F.pmod(F.xxhash64(F.lit(seed), "source"), size)).otherwise(0)
    arcs = targets.withColumn("_words", words).withColumn("_start", start)
    ends = arcs.where("_words > 0").select(F.col("source").alias("_of"), F.explode(F.map_from_arrays(
        F.array(F.lit("first_draw"), F.lit("stop_draw")), F.array("_start", F.pmod(F.col("_start") + F.col("_words"), size)))).alias("_end", "_place"))

    # First the range of hashes in which an end of the arc lies, then the first document there that begins at or behind it.
    in_range = F.shiftright("draw", 64 - _RANGE_BITS)
    ranges = drawn.groupBy("source", in_range.alias("range")).agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))).where("size > 0")
    inside = (F.col("_place") >= F.col("before")) & (F.col("_place") < F.col("before") + F.col("size"))
    found = ranges.join(ends, F.col("source").eqNullSafe(F.col("_of")) & inside).select("_of", "_end", "_place", "range", "before")

    same_draw = drawn.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    near = same_draw.join(found, F.col("source").eqNullSafe(F.col("_of")) & (in_range == F.col("range")))
    order = Window.partitionBy("_of", "_end").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    ended = near.withColumn("_behind", F.col("before") + F.sum("size").over(order))
    # The document that covers the place begins before it, so the bound is the next hash.
    covering = F.min(F.when(F.col("_behind") > F.col("_place"), F.struct("draw", (F.col("_behind") - F.col("size")).alias("begins"))))
    bounds = ended.groupBy("_of", "_end", "_place").agg(covering.alias("_at"))
    bound = F.col("_at.draw") + F.when(F.col("_at.begins") < F.col("_place"), 1).otherwise(0)
    bounds = bounds.groupBy("_of").agg(*[F.max(F.when(F.col("_end") == end, bound)).alias(end) for end in ("first_draw", "stop_draw")],
                                       F.lit(True).alias("_drawn"))
    joined = arcs.join(bounds, F.col("source").eqNullSafe(F.col("_of")), "left")
    wraps = F.col("_start") + F.col("_words") >= size
    return joined.select(*targets.columns, "first_draw", "stop_draw", wraps.alias("wraps"), F.coalesce("_drawn", F.lit(False)).alias("extra"))


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> tuple[DataFrame, str]:
    """The documents with one more column, and its name: a struct of size, source_size, target and copies.

    Size counts words. A null text has size 0, as has an empty one; null sources
    form a source of their own; rows that repeat a document are drawn alike; an
    empty table stays empty. The input's own columns are left as they are.
    """
    name = free_name(docs, "mix")
    path = new_run_dir(docs.sparkSession, "draws")
    docs.select("source", _draw(seed).alias("draw"), word_count().alias("size")).write.parquet(path)
    drawn = docs.sparkSession.read.parquet(path)
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = extra_arcs(drawn, source_targets(sizes, weights, max_repeats), seed)
    if sizes.count() <= _BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    source = free_name(docs, "mix_source")
    targets = targets.select(F.col("source").alias(source), F.struct(*targets.columns[1:]).alias(f"{source}_target"))
    joined = docs.join(targets, docs["source"].eqNullSafe(F.col(source)))
    of = F.col(f"{source}_target")
    whole = F.when(of["source_size"] > 0, F.floor(of["target"] / of["source_size"])).otherwise(0)
    behind_first, before_stop = _draw(seed) >= of["first_draw"], _draw(seed) < of["stop_draw"]
    extra = of["extra"] & F.when(of["wraps"], behind_first | before_stop).otherwise(behind_first & before_stop)
    mixed = F.struct(word_count().alias("size"), of["source_size"].alias("source_size"), of["target"].alias("target"),
                     (whole + extra.cast("long")).alias("copies"))
    return joined.select(*[F.col(c) for c in docs.columns], mixed.alias(name)), name


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``."""
    planned, name = mix_plan(docs, **options)
    copies = F.expr(f"explode(array_repeat(0, cast({name}.copies as int)))")
    return planned.select(*docs.columns, copies.alias(free_name(docs, "copy"))).select(*docs.columns)


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and taken, the words that the mix takes of it."""
    planned, name = mix_plan(docs, **options)
    mix = F.col(name)
    return planned.select("doc_id", mix["size"].alias("size"), mix["source_size"].alias("source_size"),
                          mix["target"].alias("target"), (mix["size"] * mix["copies"]).alias("taken"))
