"""Mixing of sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxline.util import cut_lineage

#: Rank bins of a source hold about this many documents.
BIN_ROWS = 1_000
#: Plans of up to this many sources (about 100 bytes each) are broadcast.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    totals: list[tuple[str | None, int]], weights: tuple[float, ...], max_repeats: float
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources, ordered by code point with null last, get ``weights`` in turn and
    share the words of all sources in that proportion.  No target exceeds
    ``max_repeats`` times its source; what is above goes to the others by
    weight, again and again until none is above.
    """
    ordered = sorted(totals, key=lambda x: (x[0] is None, x[0] or ""))
    weight = {s: weights[i % len(weights)] for i, (s, _) in enumerate(ordered)}
    size = dict(ordered)
    left, open_sources, target = float(sum(size.values())), set(size), {}
    while open_sources:
        share = sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if left * weight[s] / share > max_repeats * size[s]}
        if not over:
            return target | {s: left * weight[s] / share for s in open_sources}
        target |= {s: max_repeats * size[s] for s in over}
        left -= sum(target[s] for s in over)
        open_sources -= over
    return target


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def mix_plan(
    docs: DataFrame,
    source_col: str = "source",
    text_col: str = "text",
    id_col: str = "doc_id",
    weight_col: str | None = None,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how often each document enters a mix of sources.

    Returns a struct column ``doc`` with the columns of ``docs`` as they are,
    and ``size`` (words), ``source_size``, ``target`` (words to take from the
    source) and ``copies`` (0 to ``max_repeats``).

    A source whose target is 2.4 times its size takes every document twice,
    and a sample in which each has inclusion probability 0.4; ``weight_col``
    makes copies proportional to a document's weight within its source.  The
    sample takes documents in the order of their random odds divided by their
    inclusion odds, up to the one that brings the words taken closest to the
    target.  Random numbers are hashes of id, text and ``seed``: a rerun takes
    the same documents whatever the partitioning, and rows that repeat id and
    text are taken alike.  Null ids and sources are values like any other; a
    text without words has size 0; a null or negative weight counts as 0.

    Texts are read, not moved.  The place where the order is cut is found from
    totals of rank bins and the rows of one bin per source, so a source with
    most of the documents is spread over as many tasks as it has bins.  The
    driver sees one row per source.
    """
    spark = docs.sparkSession
    weight = F.lit(1.0) if weight_col is None else F.greatest(F.coalesce(F.col(weight_col).cast("double"), F.lit(0.0)), F.lit(0.0))
    draw = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"),
        weight.alias("weight"),
        ((F.shiftrightunsigned(draw, 11) + 0.5) / float(2**53)).alias("u"),
    )
    rows = cut_lineage(sized.drop("doc"), "mixing")
    totals = rows.groupBy("source").agg(
        F.count("*").alias("n"), F.sum("size").alias("size"), F.sum(F.col("weight") * F.col("size")).alias("weighted")
    ).collect()
    target = source_targets([(r.source, r["size"]) for r in totals], weights, max_repeats)
    plan = spark.createDataFrame(
        [(r.source, r["size"], target[r.source], target[r.source] / r.weighted if r.weighted else 0.0, -(-r.n // BIN_ROWS)) for r in totals],
        "own_source string, source_size long, target double, rate double, bins long",
    )

    def ranked(df: DataFrame, sources: DataFrame) -> DataFrame:
        """Attach the source's plan, the certain copies and the place in the sampling order."""
        sources = F.broadcast(sources) if len(totals) <= BROADCAST_SOURCES else sources
        expected = F.least(F.lit(float(max_repeats)), F.col("rate") * F.col("weight"))
        usual = F.least(F.lit(float(max_repeats)), F.col("rate"))
        odds = lambda x: _log_odds(F.least(F.greatest(x - F.floor(x), F.lit(1e-9)), F.lit(1 - 1e-9)))
        order = _log_odds(F.col("u")) - odds(expected)
        return (
            df.join(sources, F.col("source").eqNullSafe(F.col("own_source")))
            .withColumns({"certain": F.floor(expected), "order": order, "sampled": expected > F.floor(expected)})
            .withColumn("bin", F.floor(F.col("bins") / (1 + F.exp(-(F.col("order") + odds(usual))))))
        )

    placed = ranked(rows, plan)
    bins = placed.groupBy("source", "bin").agg(
        F.first("target").alias("target"),
        F.sum(F.col("certain") * F.col("size")).alias("sure"),
        F.sum(F.when(F.col("sampled"), F.col("size")).otherwise(0)).alias("words"),
    )
    whole, upto = Window.partitionBy("source"), Window.partitionBy("source").orderBy("bin")
    bins = bins.withColumns({"need": F.col("target") - F.sum("sure").over(whole), "upto": F.sum("words").over(upto)})
    edge = bins.filter("upto >= need and upto - words < need").groupBy(F.col("source").alias("edge_source")).agg(
        F.min(F.struct("bin", (F.col("need") - F.col("upto") + F.col("words")).alias("need"))).alias("edge")
    )
    inside = placed.filter("sampled").join(edge, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("bin") == F.col("edge.bin")))
    before = F.sum("size").over(Window.partitionBy("source", "bin").orderBy("order")) - F.col("size")
    last = (
        inside.withColumn("before", before)
        .filter(F.col("before") + F.col("size") / 2 <= F.col("edge.need"))
        .groupBy("source").agg(F.max("order").alias("last"))
        .withColumnRenamed("source", "last_source")
    )
    short = bins.groupBy("source").agg(F.max("need").alias("need"), F.max("upto").alias("all"))
    cut = (
        short.withColumnRenamed("source", "cut_source")
        .join(edge, F.col("cut_source").eqNullSafe(F.col("edge_source")), "left")
        .join(last, F.col("cut_source").eqNullSafe(F.col("last_source")), "left")
        .select("cut_source", F.when(F.col("need") <= 0, -1).when(F.col("edge").isNull(), 2**62).otherwise(F.col("edge.bin")).alias("edge_bin"), "last")
    )
    cut = plan.join(cut, F.col("own_source").eqNullSafe(F.col("cut_source"))).drop("cut_source")
    cut = cut_lineage(cut, "mixing")
    taken = F.col("sampled") & ((F.col("bin") < F.col("edge_bin")) | ((F.col("bin") == F.col("edge_bin")) & (F.col("order") <= F.col("last"))))
    return ranked(sized, cut).select(
        "doc", "size", "source_size", "target", (F.col("certain") + F.coalesce(taken, F.lit(False)).cast("long")).alias("copies")
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows and columns of ``docs``, each row as often as ``mix_plan`` says."""
    planned = mix_plan(docs, **settings).filter("copies > 0")
    return planned.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")
