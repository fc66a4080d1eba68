"""Mix the sources of a corpus to target weights, measured in words.

Sources in code point order, a null source last, weigh 1, 2, 3, 1, 2, 3 and so
on, and share out as many words as the corpus has.  No source is repeated more
than LARGEST_REPEAT times: what it cannot take is shared among the others by
weight, until every target is within its limit.

Each document gets a random place in its source: a hash of its id and text.
As hashes are spread evenly, cutting their range into equal slices sorts a
source into parts of equal size without sampling, however large it is.  Sums
per slice, added up in order, give the words before each slice, and a window
inside the slice those before each document.  A source is then taken whole as
often as it fits its target, and once more up to the exact word at which the
target is reached.

Everything is DataFrame operations.  A null or empty text has no words and is
never taken.  Repeated rows and ties of the hash count as separate documents;
equal ones are interchangeable, so reruns agree.  An empty table gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
LARGEST_REPEAT = 3
SLICES = 1024  # per source
SEED = 17


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from one row per source (source, source_size).

    With a common level L, each source gets min(limit, weight * L), and L is
    such that all words are given out.  Sources reach their limit in the order
    of limit / weight, so L follows from running sums in that order.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn(
        "limit", F.lit(LARGEST_REPEAT) * F.col("source_size")
    )
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    open_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    levels = weighted.withColumn("level", open_words / open_weight)
    # The first source that does not reach its limit at its level sets the level of all.
    holds = F.col("level") * F.col("weight") <= F.col("limit")
    common = F.min_by(F.when(holds, F.col("level")), F.when(holds, F.col("limit") / F.col("weight"))).over(everything)
    target = F.least(F.col("limit").cast("double"), F.col("weight") * common)
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text, source): doc_id, source, size, source_size, target, taken.

    ``taken`` counts the words the mix takes from the document, repeats included.
    """
    checkpoint_root(docs.sparkSession)
    place = F.xxhash64("doc_id", "text", F.lit(SEED))
    sized = docs.select(
        "doc_id", "source", word_count("text").alias("size"), place.alias("place"),
        F.floor((place / F.lit(2.0**64) + 0.5) * SLICES).cast("int").alias("slice"),
    ).checkpoint()

    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("before_slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")))
    starts = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("of_source"), F.col("slice").alias("of_slice"), "before_slice", "source_size", "target"
    )
    within = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice"))
    )
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - rounds * F.col("source_size") - F.col("before_slice") - F.col("before")
    taken = F.col("size") * rounds + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as mixed: each document as often as it is taken.

    Documents stay whole: the one at which a source reaches its target is
    taken once more if at least half of it fits.  Rows sharing an id share
    the largest number of copies.
    """
    copies = (
        mix_sources(docs).where("taken > 0")
        .groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
    )
    repeated = docs.join(copies.where("copies > 0"), "doc_id")
    return repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)
