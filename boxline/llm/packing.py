"""Packing of tokenised documents into training sequences."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boxline.util import cut_lineage, ship_package, spread

#: The split pattern of the vocabulary's byte-level tokenizer.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
#: The id that closes each document.
CLOSING_ID = 1
#: Longer texts are tokenised in parts of about this many characters.
PART = 200_000
#: A place where any text may be cut without changing its tokens: between words.
BETWEEN_WORDS = re.compile(r"(?<=[a-z])(?= [a-z])")
#: Pieces numbered together in one window, about.
BUCKET_ROWS = 1_000


@cache
def tokenizer(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer whose ranks lie in ``folder``; loaded once per Python process."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


@cache
def patient_tokenizer(folder: str) -> Tokenizer:
    """The same tokenizer, several times slower, for texts of any make."""
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def _encode(part: str, folder: str) -> np.ndarray:
    try:
        return tokenizer(folder).encode_to_numpy(part, allowed_special="all")
    except ValueError:  # The split pattern gives up on about a million spaces in a row.
        return np.array(patient_tokenizer(folder).encode(part, add_special_tokens=False).ids, np.uint32)


def _parts(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > PART and (cut := BETWEEN_WORDS.search(text, at + PART)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """A document's ids: those of its whole text, then the closing id."""
    parts = [_encode(part, folder) for part in _parts(text or "")]
    return np.concatenate([*parts, [CLOSING_ID]]).astype("<u4")


def pieces(docs: DataFrame, length: int, folder: str, id_col: str, text_col: str) -> DataFrame:
    """Tokenise documents and cut them into pieces of ``length`` ids, the last one shorter."""
    ship_package()

    def cut(batches):
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(text.as_py(), folder)
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    found.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*found), [batch.schema.field(0).type] + [pa.int64()] * 4)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return spread(rows).mapInArrow(cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def packing_patterns(histogram: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths that fit one sequence, and how many sequences follow each.

    Shortest pack first over the histogram: lengths are placed longest first,
    each into the open packs with the most room, many equal packs at a time;
    only if none has room are new packs opened.
    """
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            room = max(by_room, default=0)
            if room < size:
                pattern, packs, room = (), left, length
            else:
                pattern, packs = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room]
            used = min(left, packs)
            if packs > used:
                by_room.setdefault(room, []).append((pattern, packs - used))
            by_room.setdefault(room - size, []).append(((*pattern, size), used))
            left -= used
    return [pack for room in sorted(by_room) for pack in by_room[room]]


def pack(
    docs: DataFrame, length: int = 2048, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack documents into sequences of at most ``length`` token ids.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of
    that document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers), ``doc_tokens`` (ids of the
    document, with the closing one), and its place, ``sequence_id`` and
    ``offset``.  Sequences are numbered from 0 and filled without gaps from
    offset 0; every id of every document lies in one piece.  A null text is an
    empty one and still has its closing id.  Repeated rows are packed as often
    as they come; null ids are kept.

    Only the histogram of piece lengths (``length`` rows at most) reaches the
    driver, which turns it into packing patterns.  Each piece finds its slot by
    its rank among the pieces of its length; ranks are counted in buckets, so
    that a frequent length is no more work for one task than a rare one.
    ``tokenizer_dir`` (by default the environment's ``TOKENIZER_DIR``) must be
    readable on every executor.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    cut = cut_lineage(pieces(docs, length, folder, id_col, text_col), "packing")
    histogram = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    patterns = packing_patterns(histogram, length)

    # A slot takes the pieces of one length from a first rank on: one for each sequence of its pattern.
    slots, ranks, sequences = [], dict.fromkeys(histogram, 0), 0
    for pattern, packs in patterns:
        offset = 0
        for size in pattern:
            slots.append((size, ranks[size], sequences - ranks[size], offset))
            ranks[size] += packs
            offset += size
        sequences += packs
    sizes, firsts, shifts, offsets = np.array(sorted(slots), np.int64).reshape(-1, 4).T
    keys = sizes << 48 | firsts

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(size: pa.Array, rank: pa.Array) -> pa.Array:
        rank = rank.to_numpy(zero_copy_only=False)
        slot = np.searchsorted(keys, size.to_numpy(zero_copy_only=False) << 48 | rank, "right") - 1
        return pa.StructArray.from_arrays([pa.array(rank + shifts[slot]), pa.array(offsets[slot])], ["sequence_id", "offset"])

    buckets = -(-sum(histogram.values()) // BUCKET_ROWS) or 1
    cut = cut.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    counts = cut.groupBy("length", "bucket").count()
    upto = F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")
    counts = counts.select("length", "bucket", upto.alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "start"))
    ranked = cut.withColumn("within", within).join(counts, ["length", "bucket"])
    placed = ranked.withColumn("place", place(F.col("length"), F.col("before") + F.col("within") - 1))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset")
