"""The operators applied to the tables of a folder, with the parameters used in production."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.llm import (
    embeddings, exact_dedup, language, licenses, line_dedup, mixing, packing, periodic, sharding, simhash, substrings, vector_codes, warc,
)
from boxline.util import bounded_broadcast, cut_lineage, run_folder, table_path

#: Labels whose error sums are sent to every task, at most.
BROADCAST_LABELS = 100_000


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "documents"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, normalise the archives, and report every record read back."""
    pages = spark.read.parquet(table_path(tables, "pages"))
    folder = run_folder(spark, "warc")
    warc.write_monolithic(warc.page_records(pages), f"{folder}/monolithic")
    return warc.read_archives(warc.normalise_archives(spark, f"{folder}/monolithic", f"{folder}/normalised"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Every license notice in the documents."""
    return licenses.license_notices(documents(spark, tables))


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    cleaned = substrings.drop_repeated_strings(documents(spark, tables), length=200)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return embeddings.embedding_groups(spark.read.parquet(table_path(tables, "embeddings")), cosine=0.95)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash groups of all documents: 3-word shingles, up to 3 differing bits."""
    return simhash.simhash_groups(documents(spark, tables), shingle_words=3, max_distance=3)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 token ids."""
    return packing.pack(documents(spark, tables), length=2048)


def exact_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact_dedup.exact_groups(documents(spark, tables))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a 5:2:1 mix of the sources takes."""
    plan = mixing.mix_plan(documents(spark, tables), weights=(5, 2, 1), max_repeats=3)
    return plan.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum of its id: kept from learning, to measure accuracy on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from labelled documents that are not held out."""
    docs = documents(spark, tables)
    models = language.learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    found = language.identify_languages(docs.select("doc_id", "text"), models)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.lang_pred", "language.score", "language.rejected")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the multi-line passages that an earlier document already has."""
    return line_dedup.drop_repeated_passages(documents(spark, tables))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document, and its place there: 24 shards of equal counts and like mixture."""
    plan = sharding.shard_plan(documents(spark, tables).select("doc_id", "text", "source"), shards=24)
    return plan.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """Per document, its longest run of periodic words, and digests of all runs and of the text without repeats."""
    found = periodic.periodic_runs(docs)
    rank = lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))
    longest = F.array_max(F.transform("runs", rank))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    rows = found.select("doc_id", "collapsed", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), listed.alias("listed"))
    return rows.select(
        "doc_id",
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.col("n_runs") > 0, F.concat("listed", F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def compressed_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings as codes of 16 parts, with the error of each and of all vectors that share its label."""
    coded, books = vector_codes.compress(spark.read.parquet(table_path(tables, "embeddings")), parts=16, entries=64, rounds=2)
    coded = cut_lineage(coded.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error"), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for _, own in sorted(books.items()) for book in own for x in book.ravel().tolist())
    joined = coded.join(bounded_broadcast(by_label, BROADCAST_LABELS), F.col("label").eqNullSafe(F.col("own_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
