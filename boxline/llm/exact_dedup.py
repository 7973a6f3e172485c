"""Exact duplicates by comparing recipes of content-defined chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxline.llm.columns import cut_array, let
from boxline.util import cut_lineage

#: One word in this many ends a chunk.
WORDS_PER_CHUNK = 128
#: Bits of the filter of digests that several documents share.
FILTER_BITS = 1 << 25


def single_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def content_chunks(text: Column) -> Column:
    """Cut a single-spaced text into an array of chunks that join back to it.

    A chunk ends after a word whose own hash says so, hence equal passages
    are cut alike wherever they stand.
    """
    return let(F.split(text, " "), lambda words: cut_array(words, _chunk_ends(words), " "))


def _chunk_ends(words: Column) -> Column:
    ends = F.transform(words, lambda w, i: F.when(F.pmod(F.xxhash64(w), F.lit(WORDS_PER_CHUNK)) == 0, i + 1))
    return F.filter(ends, lambda i: i.isNotNull())


def _with_shared_digest(texts: DataFrame, suspects: DataFrame) -> DataFrame:
    """Drop most texts whose digest ``own`` is not among the suspects' before any text moves.

    The suspects set bits of a filter that has ``FILTER_BITS`` however many
    they are: at most 1,024 rows of 4 KB, hence safe to broadcast.  A text that
    shares a bit by chance is dropped by the join that follows.
    """
    place = lambda digest: F.pmod(F.xxhash64(digest), F.lit(FILTER_BITS)) + 1
    marks = suspects.select(place("digest").alias("mark"))
    bits = marks.groupBy(F.bitmap_bucket_number("mark").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    tried = texts.withColumn("mark", place("own")).join(F.broadcast(bits), F.bitmap_bucket_number("mark") == F.col("bucket"))
    tried = tried.withColumn("bit", F.bitmap_bit_position("mark"))
    octet = "cast(conv(hex(substring(bits, cast(bit div 8 as int) + 1, 1)), 16, 10) as int)"
    return tried.filter(F.expr(f"(shiftright({octet}, cast(bit % 8 as int)) & 1) = 1")).select(*texts.columns)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are identical apart from runs of white space.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest
    id among equal texts), ``group_size`` (rows with that text), ``kept`` and
    ``text_sha256`` of the normalised text.  A null text is an empty one.  Of
    rows that repeat both id and text, all are kept or none; a null id is the
    smallest only in a group without other ids.

    A text whose digest no other shares is unique and stays where it is, but
    for the few that a filter of fixed size lets through.  The others are moved once, by document, and cut into content-defined
    chunks; equal chunks (compared by their bytes) get the place where they
    first occur as their identifier, and documents are equal when their lists
    of identifiers are.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), single_spaced(F.col(text_col)).alias("text"))
    rows = cut_lineage(texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")), "exact_dedup")
    shared = rows.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest")
    suspects = cut_lineage(rows.join(shared, "digest"), "exact_dedup").groupBy("doc_id", "digest").count()

    wanted = suspects.select(F.col("doc_id").alias("id"), "digest")
    likely = _with_shared_digest(texts.withColumn("own", F.unhex(F.sha2("text", 256))), suspects)
    moved = likely.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("own") == F.col("digest")))
    chunks = moved.select("doc_id", "digest", F.posexplode(content_chunks(F.col("text"))).alias("place", "chunk"))
    chunks = cut_lineage(chunks, "exact_dedup")
    known = chunks.groupBy("chunk").agg(F.min(F.struct("digest", "doc_id", "place")).alias("chunk_id"))
    recipes = (
        chunks.join(known, "chunk")
        .groupBy("doc_id", "digest")
        .agg(F.array_sort(F.collect_set(F.struct("place", "chunk_id")))["chunk_id"].alias("recipe"))
    )
    members = recipes.join(suspects.withColumnRenamed("doc_id", "id").withColumnRenamed("digest", "own"),
                           F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("own")))
    members = cut_lineage(members.select("doc_id", "digest", "count", "recipe"), "exact_dedup")
    groups = members.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.sum("count").alias("group_size"))
    grouped = members.join(groups, "recipe").select(
        F.col("doc_id").alias("id"), F.col("digest").alias("own"), "keep_id", "group_size"
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("own"))
    return rows.join(grouped, same, "left").select(
        "doc_id",
        F.when(F.col("own").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("own").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
