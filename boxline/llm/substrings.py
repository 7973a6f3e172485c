"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxline.util import cut_lineage, ship_package, spread

#: Bytes of the anchors that bring equal strings together; the next size serves where one has too many surroundings.
ANCHORS = (64, 180)
#: Bits of the filter of repeated anchors: 16 MB, sent to every executor.
FILTER_BITS = 1 << 27
#: Different surroundings of one anchor that one task compares; an anchor with more is split further.
SURROUNDINGS = 2_000
#: Bytes sorted together, about.
BATCH = 400_000
#: Bytes of a text that anchors are chosen in at a time.
BLOCK = 1 << 22


def anchor_runs(data: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Give every string of ``length`` bytes an anchor inside it that its own bytes determine.

    Of the strings of ``size`` bytes inside, the anchor is the first with the
    smallest hash.  Returns runs of neighbouring strings with one anchor: the
    first start, the last start, and the anchor's hash.
    """
    span = length - size + 1
    n = len(data) - length + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 3
    # A doubling product over the bytes: hashes of 1, 2, 4 ... bytes.
    h, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < size:
        step = min(width, size - width)
        h = h[:-step] * np.uint64(0x9E3779B97F4A7C15) + h[step:]
        h ^= h >> np.uint64(29)
        width += step
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    # The place of the smallest hash in each span: place in the low bits, so that the first of equals wins.
    places = np.arange(len(h), dtype=np.uint64)
    low = (h & ~np.uint64(0xFFFFFF)) | places & np.uint64(0xFFFFFF)
    width = 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:n], low[span - width : span - width + n])
    anchor = (low & np.uint64(0xFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return first, np.append(first[1:], n) - 1, h[anchor[first]].view(np.int64)


def suffix_order(codes: np.ndarray, length: int) -> np.ndarray:
    """Places of a cyclic text in the order of what follows them, right for ``length`` codes at least."""
    n = len(codes)
    around = np.append(codes, codes[:6]) if n >= 6 else np.resize(codes, n + 6)
    key = np.zeros(n, np.int64)
    for k in range(7):
        key = key << 9 | around[k : k + n]
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order[1:]] != key[order[:-1]])
    known = 7
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while known < length:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        members = order[tied]
        key = rank[members] << 32 | rank[(members + known) % n]
        within = np.argsort(key, kind="stable")
        order[tied], key = members[within], key[within]
        new[tied] = np.append(True, key[1:] != key[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        known *= 2
    return order


def repeated_places(codes: np.ndarray, length: int) -> np.ndarray:
    """Marks the places of a cyclic text whose next ``length`` codes also stand at another place.

    Works on the Burrows-Wheeler transform.  The interval of all suffixes that
    begin with some string is extended backwards by each character before it,
    breadth first; an interval found at depth d ends where two neighbouring
    suffixes share d characters, so common prefixes come out by increasing
    length.  At ``length`` the search stops: borders not found by then lie
    between suffixes that share at least that much.
    """
    n = len(codes)
    order = suffix_order(codes, length)
    used = np.bincount(codes) > 0
    transform = (np.cumsum(used) - 1).astype(np.int16)[codes[order - 1]]
    levels = []
    for bit in range(max(1, int(transform.max()).bit_length())):
        ones = transform >> bit & 1
        before = np.append(0, np.cumsum(ones)).astype(np.int32)
        levels.append((before, np.int32(n) - before[-1]))
        transform = np.concatenate([transform[ones == 0], transform[ones == 1]])

    found = np.zeros(n + 1, bool)
    found[[0, n]] = True
    low, high = np.array([0], np.int32), np.array([n], np.int32)
    for _ in range(length):
        for before, zeros in levels:
            a, b = before[low], before[high]
            low, high = np.concatenate([low - a, zeros + a]), np.concatenate([high - b, zeros + b])
            some = low < high
            low, high = low[some], high[some]
        fresh = ~found[high]
        low, high = low[fresh], high[fresh]
        found[high] = True
        if not len(low):
            break
    repeated = np.empty(n, bool)
    repeated[order] = ~(found[:-1] & found[1:])
    return repeated


def _spans(marked: np.ndarray) -> tuple[list[int], list[int]]:
    """First and last index of each run of true values."""
    edges = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) - 1).tolist()


def _text_runs(data: np.ndarray, length: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``anchor_runs`` of a whole text, block by block."""
    for at in range(0, max(len(data) - length + 1, 0), BLOCK):
        first, last, anchor = anchor_runs(data[at : at + BLOCK + length - 1], length, size)
        yield first + at, last + at, anchor


def _repeated_anchors(rows: DataFrame, length: int, size: int) -> np.ndarray:
    """A bit per anchor hash, set if texts have that anchor more than once.

    The filter has ``FILTER_BITS`` bits however large the corpus is.  An anchor
    that shares a bit with a repeated one passes it and is compared for nothing.
    """

    def find(batches):
        for batch in batches:
            own, times = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text, n in zip(*batch.columns):
                for *_, anchor in _text_runs(np.frombuffer(text.as_buffer(), np.uint8), length, size):
                    own.append(anchor)
                    times.append(np.full(len(anchor), n.as_py()))
            anchors, place = np.unique(np.concatenate(own), return_inverse=True)
            n = np.bincount(place, np.concatenate(times), len(anchors)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(n)], ["anchor", "n"])

    anchors = spread(rows.select("text", "n")).mapInArrow(find, "anchor long, n long")
    repeated = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1")
    place = repeated.select((F.col("anchor").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1).alias("place"))
    blocks = place.groupBy(F.bitmap_bucket_number("place").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for block, own in blocks.collect():
        bits[(block - 1) * len(own) : block * len(own)] = np.frombuffer(own, np.uint8)
    return bits


def _surroundings(rows: DataFrame, bits: np.ndarray, length: int, size: int) -> DataFrame:
    """The bytes around anchors that pass the filter.

    Two kinds of rows: for every place its document, first start, anchor and
    digest; and, once per task, for every different surrounding its anchor,
    digest, number ``n`` and bytes ``part``.
    """

    def cut(batches):
        parts: dict[tuple[int, int], list] = {}
        for batch in batches:
            found = [(np.empty(0, np.int64),) * 3]
            digests: list[int] = []
            for k, (text, n) in enumerate(zip(batch.column("text"), batch.column("n").to_pylist())):
                data = text.as_buffer()
                for first, last, anchor in _text_runs(np.frombuffer(data, np.uint8), length, size):
                    place = anchor & (FILTER_BITS - 1)
                    some = bits[place >> 3] >> (place & 7) & 1 == 1
                    first, last, anchor = first[some], last[some], anchor[some]
                    for f, end, a in zip(first.tolist(), last.tolist(), anchor.tolist()):
                        part = data.slice(f, end - f + length)
                        digest = int.from_bytes(hashlib.blake2b(part, digest_size=8).digest(), "little", signed=True)
                        parts.setdefault((a, digest), [0, part.to_pybytes])[0] += n
                        digests.append(digest)
                    found.append((np.full(len(first), k), first, anchor))
            k, first, anchor = map(np.concatenate, zip(*found))
            ids = [batch.column(c).take(pa.array(k)) for c in ("doc_id", "row_key")]
            yield _table(kinds, [*ids, first, anchor, digests, pa.nulls(len(k)), pa.nulls(len(k))])
            if len(parts) > 50_000:
                yield from told(parts)
        yield from told(parts)

    def told(parts: dict):
        keys, values = list(parts), list(parts.values())
        none = pa.nulls(len(keys))
        yield _table(kinds, [none, none, none, [a for a, _ in keys], [d for _, d in keys], [n for n, _ in values], [part() for _, part in values]])
        parts.clear()

    kind = rows.schema["doc_id"].dataType
    schema = f"doc_id {kind.simpleString()}, row_key long, first long, anchor long, digest long, n long, part binary"
    kinds = to_arrow_schema(StructType.fromDDL(schema))
    return spread(rows).mapInArrow(cut, schema)


def _table(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _same_row():
    return F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("row_key") == F.col("own_key"))


def _compared(parts: DataFrame, length: int) -> DataFrame:
    """Compare the surroundings of each anchor: ``(anchor, digest, from, to)``, the starts of repeated strings."""

    schema = "anchor long, digest long, from long, to long"
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def search(group: dict[tuple[int, int], list]) -> pa.RecordBatch:
        sizes = [len(part) for part, _ in group.values()]
        codes = np.frombuffer(b"".join(part + b"\0" for part, _ in group.values()), np.uint8).astype(np.int64) + 1
        ends = np.cumsum(np.array(sizes) + 1)
        codes[ends - 1] = 0
        marked = repeated_places(codes, length)
        found = []
        for (key, (_, n)), size, end in zip(group.items(), sizes, ends.tolist()):
            starts = size - length + 1
            own = marked[end - size - 1 : end - size - 1 + starts]
            found += [(*key, a, b) for a, b in zip(*_spans(own if n == 1 else np.ones(starts, bool)))]
        return _table(kinds, list(zip(*found)) or [[]] * 4)

    def run(batches):
        group, held, last = {}, 0, None
        for batch in batches:
            for anchor, digest, part, n in zip(*(c.to_pylist() for c in batch.columns)):
                if held > BATCH and anchor != last:
                    yield search(group)
                    group, held = {}, 0
                own = group.setdefault((anchor, digest), [part, 0])
                held, last = held + len(part) * (own[1] == 0), anchor
                own[1] += n
        if group:
            yield search(group)

    grouped = parts.select("anchor", "digest", "part", "n").repartition("anchor").sortWithinPartitions("anchor")
    return grouped.mapInArrow(run, schema)


def repeated_spans(rows: DataFrame, length: int, anchors: tuple[int, ...] = ANCHORS) -> DataFrame:
    """Where strings start that occur more than once in ``rows (doc_id, row_key, n, text)``.

    Returns ``(doc_id, row_key, from, to)``, first and last starts; a row
    counts ``n`` times.  Where many texts share an anchor but little around it,
    its surroundings become texts of their own and are told apart by longer
    anchors, at last by whole strings, so that no anchor gathers too many.
    """
    size, *longer = anchors
    places = cut_lineage(_surroundings(rows, _repeated_anchors(rows, length, size), length, size), "substrings")
    parts = places.filter("part is not null")
    found = parts
    if size < length:
        many = parts.groupBy("anchor").count().filter(F.col("count") > SURROUNDINGS).select("anchor")
        different = parts.select("anchor", "digest").join(many, "anchor").distinct().groupBy("anchor").count()
        crowded = cut_lineage(different.filter(F.col("count") > SURROUNDINGS).select("anchor"), "substrings")
        found = parts.join(crowded, "anchor", "left_anti")
    found = _compared(found, length)
    if size < length and not crowded.isEmpty():
        inner = parts.join(crowded, "anchor").groupBy(F.col("anchor").alias("doc_id"), F.col("digest").alias("row_key"))
        inner = cut_lineage(inner.agg(F.sum("n").alias("n"), F.first("part").alias("text")), "substrings")
        inner = repeated_spans(inner, length, tuple(longer) or (length,))
        found = found.unionByName(inner.withColumnsRenamed({"doc_id": "anchor", "row_key": "digest"}))
    found = cut_lineage(found, "substrings").withColumnsRenamed({"from": "low", "to": "high"})
    own = places.filter("part is null").select("doc_id", "row_key", "first", "anchor", "digest").join(found, ["anchor", "digest"])
    return own.select("doc_id", "row_key", (F.col("first") + F.col("low")).alias("from"), (F.col("first") + F.col("high")).alias("to"))


def drop_repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also stands elsewhere.

    Elsewhere is any other place of the corpus, the same text included;
    strings are judged on the texts as given and never reach from one text
    into another.  Returns per row of ``docs``: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (unbroken removed runs) and ``kept``, the other
    bytes joined (BINARY: a cut may fall inside a character).  A null text is
    empty.  Rows that repeat id and text are repetitions of each other.

    Equal strings contain the same anchor at the same place, so each anchor's
    surroundings are compared on their own, by a bounded search on their
    Burrows-Wheeler transform.  Anchors that occur once are left out; equal
    surroundings are counted in each task and compared once, with their number.
    Texts themselves move once, compressed, to meet the places to remove.
    """
    ship_package()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("row_key"), text.alias("text"))
    spans = (
        repeated_spans(rows.withColumn("n", F.lit(1).cast("long")), length)
        .groupBy(F.col("doc_id").alias("own_id"), F.col("row_key").alias("own_key"))
        .agg(F.collect_set(F.struct("from", "to")).alias("spans"))
    )

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        return pa.array([squeeze(t.as_buffer()) for t in texts], pa.binary())

    kind = pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    @F.arrow_udf("struct<n_removed: long, n_spans: long, kept: binary>")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        done, unpack = [], zstandard.ZstdDecompressor().decompress
        for packed_text, own in zip(texts, spans):
            text = unpack(packed_text.as_buffer())
            data = np.frombuffer(text, np.uint8)
            if not own.is_valid:
                done.append({"n_removed": 0, "n_spans": 0, "kept": text})
                continue
            edges = np.zeros(len(data) + 1, np.int32)
            np.add.at(edges, own.values.field("from").to_numpy(), 1)
            np.add.at(edges, own.values.field("to").to_numpy() + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            done.append({"n_removed": int(gone.sum()), "n_spans": len(_spans(gone)[0]), "kept": data[~gone].tobytes()})
        return pa.array(done, kind)

    moved = rows.select("doc_id", "row_key", F.octet_length("text").cast("long").alias("n_bytes"), packed("text").alias("text"))
    cleaned = moved.join(spans, _same_row(), "left").withColumn("clean", remove("text", "spans"))
    return cleaned.select("doc_id", "n_bytes", "clean.*")
