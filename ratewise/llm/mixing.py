"""Mix sources to target weights by Pareto order sampling.

A source whose target is several times its size first gives whole copies of all
its documents.  The rest of its target is a sample: every document draws a random
number, documents are ranked by its odds divided by the odds of inclusion, and
the first ones are taken until their words fill the rest.  Longer documents have
higher odds, so fewer fragments enter the mix.  The random number is a hash of the
document, so reruns agree.

The cut in that order is found without sorting a source: word counts per bucket
of the rank say in which bucket it lies, and only that bucket's documents are
ordered.  Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise import session
from ratewise.llm.storage import store

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
BUCKETS = 4096


def words(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(doc_id: Column, text: Column, seed: int) -> Column:
    """A number between 0 and 1 that depends on the document and the seed alone."""
    bits = F.xxhash64(F.lit(seed), doc_id, text).bitwiseAND(F.lit((1 << 52) - 1))
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` of each source, given ``source, source_size``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the sum of all sizes.  A target stops at ``most`` times its source's
    size; what is above goes to the others by weight until none is above.  That
    leaves each target at the lower of its limit and its weight times one common
    level, which the running sums in order of limit over weight give directly.
    """
    # One row a source: these windows each order the list of sources.
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    limit = F.col("source_size") * float(most)
    tight = Window.orderBy("reach", F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    levels = weighed.withColumn("reach", limit / F.col("weight")).select(
        "*",
        ((F.sum("source_size").over(every) - F.sum(limit).over(tight) + limit)
         / (F.sum("weight").over(every) - F.sum("weight").over(tight) + F.col("weight"))).alias("level"))
    common = F.max(F.when(F.col("level") <= F.col("reach"), F.col("level"))).over(every)
    return levels.select("source", "source_size", F.least(limit, common * F.col("weight")).alias("target"))


def _rank(u: Column, share: Column) -> Column:
    """Odds of ``u`` over the odds of ``share``, squeezed into 0 to 1; 1 where nothing is to be sampled."""
    ratio = u * (1 - share) / F.greatest((1 - u) * share, F.lit(1e-300))
    return F.when(share > 0, ratio / (1 + ratio)).otherwise(F.lit(1.0))


def _preference(size: Column) -> Column:
    """How much more readily a document of ``size`` words is taken than an empty one."""
    return F.log2(size + F.lit(2))


def _share(size: Column) -> Column:
    """Chance of one more copy of a document, so that the words taken of its source make up the source's ``share``."""
    return F.least(F.lit(1.0), F.col("share") * _preference(size) / F.col("mean_preference"))


def plan_mix(sized: DataFrame, writer: session.TableWriter) -> DataFrame:
    """How to take each source, given its documents' ``source, size, u``.

    ``source, source_size, target``, ``whole`` copies of every document,
    ``share`` to sample once more, the highest rank taken in order, ``cut``, and
    that of one document more, ``last``.
    """
    sums = store(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * _preference(F.col("size"))).alias("preferred")), writer, "sums")
    means = sums.select(F.col("source").alias("mean_source"),
                        F.coalesce(F.try_divide("preferred", "source_size"), F.lit(1.0)).alias("mean_preference"))
    targets = source_targets(sums.drop("preferred"))
    targets = targets.join(means, F.col("source").eqNullSafe(F.col("mean_source"))).drop("mean_source")
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    plan = store(
        targets.withColumn("whole", copies).withColumn("rest", rest)
        .withColumn("share", F.coalesce(F.try_divide("rest", "source_size"), F.lit(0.0))),
        writer, "targets")
    ranked = sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).where("share > 0").select(
        "p.source", "rest", "size", _rank(F.col("u"), _share(F.col("size"))).alias("rank"))
    bucket = F.floor(F.col("rank") * BUCKETS)
    running = Window.partitionBy("source").orderBy("bucket")
    sums = ranked.groupBy("source", "rest", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    cut = sums.withColumn("before", F.sum("words").over(running) - F.col("words")).where(
        (F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
    cut = store(cut.select(F.col("source").alias("cut_source"), "bucket", "before"), writer, "cut-buckets")
    near = ranked.join(cut, F.col("source").eqNullSafe(F.col("cut_source")) & (bucket == F.col("bucket")))
    order = Window.partitionBy("source").orderBy("rank")
    taken = near.withColumn("upto", F.col("before") + F.sum("size").over(order)).where("upto <= rest")
    ends = taken.groupBy(F.col("source").alias("end_source")).agg(F.max("rank").alias("end"), F.max("upto").alias("upto"))
    cuts = store(
        plan.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left")
        .join(ends, F.col("source").eqNullSafe(F.col("end_source")), "left")
        .select("source", "source_size", "target", "whole", "share", "mean_preference",
                F.coalesce("end", F.col("bucket") / BUCKETS - 1e-12, F.lit(-1.0)).alias("cut"),
                (F.col("rest") - F.coalesce("upto", "before", F.lit(0))).alias("gap")),
        writer, "cuts")
    # The next document may be far longer than what is missing, so the one that fits best closes the gap.
    off = F.abs(F.col("size") - F.col("gap"))
    fitting = ranked.join(cuts.select(F.col("source").alias("cut_source"), "cut", "gap"),
                          F.col("source").eqNullSafe(F.col("cut_source"))).where((F.col("rank") > F.col("cut")) & (off < F.col("gap")))
    last = fitting.groupBy(F.col("source").alias("last_source")).agg(F.min(F.struct(off, "rank")).alias("best"))
    return store(
        cuts.join(last, F.col("source").eqNullSafe(F.col("last_source")), "left").select(
            "source", "source_size", "target", "whole", "share", "mean_preference", "cut", F.coalesce("best.rank", F.lit(-1.0)).alias("last")),
        writer, "plan")


def copies_taken(u: Column, size: Column) -> Column:
    """Copies of a document that the mix takes, by its source's plan."""
    rank = _rank(u, _share(size))
    return F.col("whole") + ((rank <= F.col("cut")) | (rank == F.col("last"))).cast("int")


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    text = docs["text"].cast("string")
    return docs.select("doc_id", "source", words(text).alias("size"), draw(docs["doc_id"], text, seed).alias("u"))


def mix_documents(docs: DataFrame, writer: session.TableWriter, seed: int = 1) -> DataFrame:
    """``docs`` mixed to the weights of their sources, in their own columns; a document taken twice is two rows.

    Words are runs of anything but white space.  A null source is a source of
    its own, a null text has no words, and documents without words come along
    with their source's whole copies.  Rows equal in id and text are taken or
    left together.  An empty table stays empty.
    """
    plan = plan_mix(store(_sized(docs, seed), writer, "sizes"), writer).withColumnRenamed("source", "plan_source")
    whole = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc")
    text = docs["text"].cast("string")
    # Words are counted and numbers drawn before the join, so that happens once for each text.
    return (
        docs.select(whole, words(text).alias("words"), draw(docs["doc_id"], text, seed).alias("u"))
        .join(plan, F.col("doc.source").eqNullSafe(F.col("plan_source")))
        .withColumn("copies", copies_taken(F.col("u"), F.col("words")))
        .select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
        .select("doc.*")
    )


def document_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with the words that the mix of all sources takes of it, and its source's target."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "mixing")
    sized = store(_sized(session.read_table(spark, table_dir, "documents"), 1), writer, "sizes")
    plan = plan_mix(sized, writer)
    return sized.join(plan, sized["source"].eqNullSafe(plan["source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies_taken(F.col("u"), F.col("size"))).alias("taken"))
