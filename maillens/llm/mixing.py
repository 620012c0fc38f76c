"""Mix sources to target weights by Pareto order sampling.

Each source gets a number of words to contribute.  A document's expected copies
are split into whole copies, which are certain, and a remainder, which is its
chance of one more.  For that copy documents are ranked by their random odds
divided by their odds of inclusion, and taken in this order as long as they fit
the source's remaining words.  Documents that are too large are passed over, so
every sample has the size asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maillens.session import ensure_checkpoint_dir
from maillens.sources.tables import read_table

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
SEED = 20_231
# Ranks are summed up within so many slices of a source, then over slices.
RANK_SLICES = 16_384


def word_count(text: Column) -> Column:
    """Number of words (runs of characters other than ASCII white space); null has none."""
    parts = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.greatest(F.size(parts), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = 1.0,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target): words each source contributes to the mix.

    ``sizes`` has columns source and size.  Sources in code point order, null
    last, take the weights in turn.  They share ``share`` of all words by weight.
    No target exceeds ``max_copies`` times its source's size; what is cut off
    goes to the others by weight, until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    capped = totals.withColumn("weight", F.element_at(F.lit(list(weights)), turn)).withColumn(
        "most", F.col("source_size") * float(max_copies))
    # Sources reach their limits in the order of limit over weight.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) * share
             - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # The level at which the limits leave off is the highest one.
    return capped.withColumn("level", level).withColumn("shared", F.max("level").over(Window.partitionBy())).select(
        "source", "source_size", F.least("most", F.col("weight") * F.col("shared")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = 1.0, max_copies: int = MAX_COPIES,
                preference: Column | None = None, seed: int = SEED) -> DataFrame:
    """(id, source, size, source_size, target, copies) of each document.

    ``copies`` is how often the mix takes the whole document, ``max_copies`` at
    most.  ``preference`` is a positive weight per document (say, its quality):
    expected copies follow it within a source; without it they are equal.  The
    last document of a source is the one whose size fits the missing words best,
    so a source misses its target by less than half a document, unless
    preferences meet the limit of copies first.

    Results depend on ids, sizes, sources and ``seed`` only, so reruns agree.
    Documents without words have size 0.  A null source is a source of its own.
    Rows that repeat an id are documents of their own; equal rows are
    interchangeable.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"),
                        (F.lit(1.0) if preference is None else preference.cast("double")).alias("liking")).checkpoint()
    liked = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("liking")).alias("liked_size"))
    targets = source_targets(sizes, weights, share, max_copies)
    targets = targets.join(liked, targets["source"].eqNullSafe(liked["source"])).select(
        targets["source"].alias("of"), "source_size", "target", "liked_size").checkpoint()

    # Expected copies, and the odds of one more than the whole ones.
    random = (F.xxhash64(F.lit(seed), "id", "size", "source").bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    expected = F.least(F.coalesce(F.col("target") * F.col("liking") / F.col("liked_size"), F.lit(0.0)), F.lit(float(max_copies)))
    usual = F.pmod(F.coalesce(F.col("target") / F.col("source_size"), F.lit(0.0)), F.lit(1.0))
    ranked = (sizes.join(targets, sizes["source"].eqNullSafe(targets["of"])).withColumn("expected", expected)
              .withColumn("whole", F.floor("expected")).withColumn("chance", F.col("expected") - F.col("whole"))
              .withColumn("odds", _odds(random) / _odds(F.col("chance")) * _odds(usual))
              # Monotone in the odds ratio, and even over 0 to 1 if all chances are equal.
              .withColumn("rank", F.col("odds") / (1 + F.col("odds")))
              .withColumn("slice", F.floor(F.col("rank") * RANK_SLICES)).drop("of", "odds", "liking", "liked_size"))
    ranked = ranked.withColumn("grows", F.col("whole") < max_copies).withColumn("row", F.monotonically_increasing_id()).withColumn(
        "key", F.struct("rank", "id", "size", "row")).checkpoint()
    passes = _passes(ranked).groupBy(F.col("source").alias("of")).agg(F.collect_list(F.struct("start", "rest")).alias("passes"))
    fits = F.forall("passes", lambda p: F.coalesce(F.col("key") < p["start"], F.lit(False)) | (F.col("size") <= p["rest"]))
    placed = ranked.join(F.broadcast(passes), ranked["source"].eqNullSafe(passes["of"])).withColumn("taken", F.col("grows") & fits).select(
        "id", "source", "size", "source_size", "target", "whole", "rank", "grows", "taken").checkpoint()

    # The rest is filled by the document that fits it best.
    rest = placed.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("size") * (F.col("whole") + F.col("taken").cast("int")))).alias("rest"))
    last = (placed.join(rest.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
            .where("grows and not taken and size > 0 and size < 2 * rest").groupBy("source")
            .agg(F.min(F.struct(F.abs(F.col("size") - F.col("rest")), "rank", "id", "size")).alias("last"))
            .select(F.col("source").alias("of"), "last"))
    chosen = placed.join(last, placed["source"].eqNullSafe(last["of"]), "left")
    more = F.col("taken") | F.coalesce(F.col("grows") & (F.struct("rank", "size") == F.struct("last.rank", "last.size"))
                                       & F.col("id").eqNullSafe(F.col("last.id")), F.lit(False))
    return chosen.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                         (F.col("whole") + more.cast("long")).alias("copies"))


def _passes(ranked: DataFrame) -> DataFrame:
    """(source, start, rest): the words missing in a source from the document with key ``start`` on.

    Each pass takes all documents no larger than ``rest`` in rank order, up to
    the first one that does not fit any more.  The next pass starts there with
    the words still missing, for which that document is too large.  The last
    pass takes all that are small enough.  The first has a null ``start``.
    """
    growing = ranked.where("grows and size > 0").select("source", "slice", "size", "key")
    state = ranked.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * F.col("whole"))).alias("rest")).select(
        "source", F.lit(None).cast(ranked.schema["key"].dataType).alias("start"), "rest").checkpoint()
    passes = state
    in_slice = Window.partitionBy("source", "slice").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    while not state.isEmpty():
        now = F.broadcast(state.withColumnRenamed("source", "of"))
        small = growing.join(now, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") <= F.col("rest"))
                             & F.coalesce(F.col("key") > F.col("start"), F.lit(True))).drop("of", "start")
        slices = small.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("rest").alias("rest")).withColumn(
            "before", F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words"))
        full = F.broadcast(slices.where("before <= rest and before + words > rest").select(
            F.col("source").alias("of"), F.col("slice").alias("part"), "before"))
        state = (small.join(full, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
                 .withColumn("left", F.col("rest") - F.col("before") - F.sum("size").over(in_slice)).where("left < 0")
                 .groupBy("source").agg(F.min(F.struct("key", (F.col("left") + F.col("size")).alias("rest"))).alias("next"))
                 .select("source", F.col("next.key").alias("start"), "next.rest").checkpoint())
        passes = passes.union(state)
    return passes


def _odds(chance: Column) -> Column:
    kept = F.greatest(F.least(chance, F.lit(1 - 1e-12)), F.lit(1e-12))
    return kept / (1 - kept)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes from every document, beside its source's size and target."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
