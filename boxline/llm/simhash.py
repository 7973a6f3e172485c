"""SimHash near-duplicates by tiled exact comparison of fingerprints."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.llm.components import connected_components, spanning_links
from boxline.util import cut_lineage, ship_package, spread

SEED = 42
#: Fingerprints per tile at most, about: one comparison of two tiles takes 32 MB.
TILE = 2048
#: Shingles hashed at a time, so that a very long text needs no more memory than this.
BLOCK = 100_000


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles, as an unsigned integer.

    A-Z count as a-z; words are separated by ASCII white space.  A bit is set
    when it is set in more than half of the shingles' hashes.  A text with
    fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, BLOCK):
        part = words[at : at + BLOCK + size - 1]
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
        starts = (ends - np.fromiter(map(len, part), np.int64, len(part)) - 1).tolist()
        joined = b" ".join(part)
        hashes = [digest(joined[s:e], SEED) for s, e in zip(starts, (ends[size - 1 :] - 1).tolist())]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(doc_id, text_key, bits)`` per row of ``docs``.

    ``bits`` is the fingerprint's bits as a signed BIGINT, ``text_key`` a hash of the whole text.
    """
    ship_package()

    @F.arrow_udf("bigint")
    def bits(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return spread(rows).select("doc_id", F.xxhash64("text").alias("text_key"), bits("text").alias("bits"))


def _cell(bits) -> list:
    """Set bits in each quarter of a fingerprint."""
    return [F.bit_count(F.shiftrightunsigned(bits, 16 * k).bitwiseAND(F.lit(0xFFFF))).cast("int") for k in range(4)]


def _code(cell) -> int:
    return sum(int(c) * 32**k for k, c in enumerate(cell))


def linked_fingerprints(bits: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``bits`` differing in few enough places.

    Fingerprints are laid out in tiles of equal population counts, counted in
    each quarter of the fingerprint.  Two fingerprints within the radius have
    counts that differ by no more than the radius in total, so all other pairs
    of tiles are skipped; the rest are compared in full with exclusive-or and
    bit counts.  Of the links in a pair of tiles, enough to connect the same
    fingerprints are returned.
    """
    distinct = bits.select("bits").distinct()
    code = sum(c * 32**k for k, c in enumerate(_cell(F.col("bits"))))
    distinct = cut_lineage(distinct.select("bits", code.alias("cell")), "fingerprints")
    # One row per combination of four counts from 0 to 16: 83,521 rows at most.
    parts = distinct.groupBy("cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    tiles = (
        distinct.join(F.broadcast(parts), "cell")
        .groupBy("cell", F.expr("pmod(xxhash64(bits), parts)").alias("part"))
        .agg(F.collect_list("bits").alias("tile"))
    )
    tiles = cut_lineage(tiles, "tiles")
    steps = [s for s in product(range(-max_distance, max_distance + 1), repeat=4) if sum(map(abs, s)) <= max_distance]
    near = F.array(*[F.lit(_code(s)) for s in steps if s >= (0, 0, 0, 0)])
    left = tiles.select(
        F.col("cell").alias("own_cell"), F.col("part").alias("own_part"), F.col("tile").alias("own"), F.explode(near).alias("step")
    ).withColumn("cell", F.col("own_cell") + F.col("step"))
    pairs = left.join(tiles, "cell").filter("step <> 0 or own_part <= part").select("own", "tile")

    def compare(batches):
        for batch in batches:
            found = []
            for own, other in zip(batch.column(0), batch.column(1)):
                a, b = own.values.to_numpy(), other.values.to_numpy()
                # Unsigned: numpy counts the bits of a negative number's absolute value.
                differing = np.bitwise_count(a.view(np.uint64)[:, None] ^ b.view(np.uint64)[None, :])
                i, j = np.nonzero(differing <= max_distance)
                differ = a[i] != b[j]
                if differ.any():
                    found.append(spanning_links(a[i[differ]], b[j[differ]]))
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def _chains(rows: DataFrame, max_distance: int) -> DataFrame:
    """``(bits, first, chain)`` per distinct fingerprint: its smallest document id, and its group."""
    chains = connected_components(linked_fingerprints(rows, max_distance))
    first = rows.groupBy("bits").agg(F.min("doc_id").alias("first"))
    first = first.join(chains, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("chain")
    )
    return cut_lineage(first, "simhash")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents whose SimHash fingerprints lie within ``max_distance`` bits, in chains.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest document id that
    links reach.  Null and empty texts have fingerprint zero and link like any
    other.  Rows repeated in the input are repeated in the result; a null id
    is never the smallest unless all ids of its group are null.

    Comparison is exact: tiles are skipped only when their population counts
    rule out a link, so its work grows with the square of the number of
    distinct fingerprints, at about one pair in forty.
    """
    ship_package()
    rows = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    first = _chains(rows, max_distance)
    lowest = first.groupBy("chain").agg(F.min("first").alias("component_id"))
    named = first.join(lowest, "chain").select("bits", "component_id")
    return rows.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row of each group that ``simhash_groups`` finds, with all its columns.

    It is the one with the smallest id; a row without an id is kept only where
    all rows of its group have none.  Of rows that repeat id and text one stays.
    """
    rows = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    alike = rows.groupBy("doc_id", "text_key", "bits").count().join(_chains(rows, max_distance).select("bits", "chain"), "bits")
    low = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key", "count")).alias("low")
    kept = alike.groupBy("chain").agg(low).select(F.col("low.doc_id").alias("own_id"), F.col("low.text_key").alias("own_key"), F.col("low.count").alias("n"))
    kept = cut_lineage(kept, "simhash")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.col(id_col).alias("id"), F.xxhash64(F.col(text_col).cast("binary")).alias("key"))
    found = rows.join(kept.select("own_id", "own_key"), (F.col("key") == F.col("own_key")) & F.col("id").eqNullSafe(F.col("own_id")))
    if not kept.filter("n > 1").isEmpty():
        found = found.dropDuplicates(["own_id", "own_key"])
    return found.select("row.*")
