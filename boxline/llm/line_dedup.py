"""Removal of multi-line passages that repeat across documents."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxline.llm.columns import hash_filter, let, maybe_among
from boxline.util import cut_lineage

#: One line in this many ends a chunk.
LINES_PER_CHUNK = 3


def line_id(line: Column, seed: int) -> Column:
    """128 bits that stand for a line."""
    return F.struct(F.xxhash64(F.lit(seed), line).alias("low"), F.xxhash64(line, F.lit(seed)).alias("high"))


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc, row_key, lines)``: of each document ``(doc, row_key, text)``, the lines that occur elsewhere too, or again.

    ``lines`` is an array of ``(line, id, blank)`` by line number.  Equal lines
    have equal ids and different lines different ones: the bytes of all lines
    that share an id are compared, and if any differ, ids are drawn anew.
    """
    for seed in count():
        every = docs.select("doc", "row_key", F.posexplode(F.split("text", "\n")).alias("line", "content"))
        named = every.withColumn("id", line_id(F.col("content"), seed))
        blank = ~F.col("content").rlike(r"[^\x20\x09-\x0D]")
        places = cut_lineage(named.select("doc", "row_key", "line", "id", blank.alias("blank")), "line_dedup")
        several = places.groupBy("id.low").agg(F.count("*").alias("n")).filter("n > 1").select("low")
        known = cut_lineage(hash_filter(several), "line_dedup")
        among = lambda lines: maybe_among(lines, F.col("id.low"), known, "repeated").filter("repeated")
        contents = among(named.select("id", "content")).groupBy("id", "content").agg(F.count("*").alias("n"))
        if contents.groupBy("id").count().filter("count > 1").isEmpty():
            lines = F.array_sort(F.collect_set(F.struct("line", "id", "blank"))).alias("lines")
            return cut_lineage(among(places).groupBy("doc", "row_key").agg(lines), "line_dedup")


def _run(at: Column, size: Column) -> Column:
    """``size`` lines of a document from the one at index ``at`` of its repeated lines."""
    own = F.slice("lines", at + 1, size)
    return F.struct(at.alias("at"), F.get("lines", at)["line"].alias("start"), F.transform(own, lambda r: F.struct(r["id"], r["blank"])).alias("ids"))


def line_chunks() -> Column:
    """Cut a document's repeated lines into runs of neighbouring lines.

    A hash rolls over the ids of each line and the line before it; where it
    says so, a run ends.  It also ends before a line that occurs nowhere else.
    Lines added or removed elsewhere therefore leave the cuts inside a repeated
    passage where they were.
    """

    def end(line: Column, i: Column) -> Column:
        before, after = F.get("lines", i - 1), F.get("lines", i + 1)
        joined = F.when(before["line"] == line["line"] - 1, before["id"])
        ends = F.coalesce(after["line"] != line["line"] + 1, F.lit(True)) | (F.pmod(F.xxhash64(joined, line["id"]), F.lit(LINES_PER_CHUNK)) == 0)
        return F.when(ends, i + 1)

    ends = F.filter(F.transform("lines", end), lambda i: i.isNotNull())
    return let(F.concat(F.array(F.lit(0)), ends), lambda b: F.transform(F.slice(b, F.lit(1), F.size(b) - 1), lambda at, i: _run(at, F.get(b, i + 1) - at)))


def line_pairs() -> Column:
    """Every repeated line with the next one where that is repeated too, but for those at the indexes ``known``."""
    places = F.array_except(F.slice(F.sequence(F.lit(0), F.size("lines")), F.lit(1), F.size("lines") - 1), F.coalesce("known", F.array().cast("array<int>")))
    neighbours = F.filter(places, lambda i: F.get("lines", i + 1)["line"] == F.get("lines", i)["line"] + 1)
    return F.transform(neighbours, lambda i: _run(i, F.lit(2)))


def _later_copies(runs: DataFrame) -> DataFrame:
    """Those of the runs ``(doc, row_key, at, start, ids)`` that an earlier place holds too.

    A run stays only in the document of its first place, there or where it
    shares lines with it.  Looking for that document's other runs, not for all
    copies of a run, keeps a run of thousands of copies spread over all tasks.
    """
    runs = runs.filter((F.size("ids") > 1) & F.exists("ids", lambda line: ~line["blank"]))
    runs = cut_lineage(runs, "line_dedup")
    first = runs.groupBy("ids").agg(F.min(F.struct("doc", "row_key", "start")).alias("first"))
    first = first.select(F.col("ids").alias("own_ids"), F.col("first.doc").alias("own_doc"), F.col("first.row_key").alias("own_key"), F.col("first.start").alias("own_start"))
    here = F.col("doc").eqNullSafe(F.col("own_doc")) & (F.col("row_key") == F.col("own_key")) & (F.col("ids") == F.col("own_ids"))
    found = runs.join(first, here, "left").filter("own_start is null or start >= own_start + size(ids)")
    return cut_lineage(found.select(*runs.columns), "line_dedup")


def _lines_in_text() -> Column:
    """The lines of a run but for blank ones among blank ones."""
    blank = lambda i: F.coalesce(F.get("ids", i)["blank"], F.lit(True))
    places = F.filter(F.sequence(F.lit(0), F.size("ids") - 1), lambda i: ~(blank(i - 1) & blank(i) & blank(i + 1)))
    return F.transform(places, lambda i: F.col("start") + i)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every run of two or more lines that an earlier place of the corpus already holds.

    Returns all rows and columns of ``docs`` with the text column shortened.
    Runs are equal when their bytes are; the first by (document id, place)
    stays.  Lines that repeat alone stay, and so do blank lines that have only
    blank neighbours.  Null and empty texts are returned as they are.  Rows
    that repeat id and text are one document: they come back alike.  A null id
    sorts first.

    Lines that occur once are set aside first.  The others are cut into
    content-defined chunks, which remove what repeats as a whole; what they
    leave, at the ends of a passage or where chunks were cut differently, goes
    by pairs of neighbouring lines.  Lines are compared by their bytes once;
    from then on lists of their ids move, not texts.  Of the texts themselves,
    only those that lose lines are moved.
    """
    text = F.col(f"`{text_col}`")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{id_col}`").alias("doc"), text.alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64("doc", "text"))
    lines = _repeated_lines(rows.select("doc", "row_key", "text"))
    chunks = _later_copies(lines.select("doc", "row_key", F.inline(line_chunks())))
    inside = chunks.select(F.col("doc").alias("own_doc"), F.col("row_key").alias("own_key"), F.explode(F.expr("sequence(at, at + size(ids) - 2)")).alias("at"))
    inside = inside.groupBy("own_doc", "own_key").agg(F.collect_set("at").alias("known"))
    own = F.col("doc").eqNullSafe(F.col("own_doc")) & (F.col("row_key") == F.col("own_key"))
    pairs = _later_copies(lines.join(inside, own, "left").select("doc", "row_key", F.inline(line_pairs())))

    gone = chunks.unionByName(pairs).select(F.col("doc").alias("own_doc"), F.col("row_key").alias("own_key"), F.explode(_lines_in_text()).alias("line"))
    gone = cut_lineage(gone.groupBy("own_doc", "own_key").agg(F.collect_set("line").alias("gone")), "line_dedup")
    tried = maybe_among(rows, F.col("row_key"), hash_filter(gone.select("own_key")), "changed")

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    shorter = F.when(F.col("gone").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), kept))
    changed = tried.filter("changed").join(gone, own, "left").select("row", shorter.alias("text"))
    every = tried.filter("not changed").select("row", "text").unionByName(changed)
    return every.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])
