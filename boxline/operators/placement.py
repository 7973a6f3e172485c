"""Place open demand on open supply so that the most capacity is served.

A supply can serve a demand whose dates it covers.  Demands are taken by start
date; each draws on the supplies that have started by then, the one that ends
first among those that end late enough.  Every supply left open for a demand is
open for all later ones too, as far as its start goes, so keeping the latest
ends is never worse: no other placement serves more.

Large markets are cut into date islands, between which nothing can be served.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.operators.allocation import PROBE, SIDES, STORED, book_sizes, in_parts
from boxline.util import ship_package

PLACEMENT = "market bigint, demand_id string, supply_id string, teu bigint"


class _Supplies:
    """Open supplies ``[end, id, teu]`` in order, in blocks, so that a change moves few others."""

    WIDTH = 1000

    def __init__(self):
        self.firsts: list[list] = []
        self.blocks: list[list[list]] = []

    def add(self, supply: list) -> None:
        if not self.blocks:
            self.firsts, self.blocks = [supply], [[supply]]
            return
        k = max(bisect_right(self.firsts, supply) - 1, 0)
        block = self.blocks[k]
        insort(block, supply)
        if len(block) > self.WIDTH:
            half = len(block) // 2
            self.blocks.insert(k + 1, block[half:])
            self.firsts.insert(k + 1, block[half])
            del block[half:]
        self.firsts[k] = block[0]

    def serve(self, end: int, teu: int):
        """Draw up to ``teu`` from the supplies that end first, but not before ``end``; yields ids and TEU."""
        k = max(bisect_left(self.firsts, [end]) - 1, 0)
        while teu and k < len(self.blocks):
            block = self.blocks[k]
            first = at = bisect_left(block, [end])
            while teu and at < len(block):
                supply = block[at]
                taken = min(teu, supply[2])
                yield supply[1], taken
                teu -= taken
                supply[2] -= taken
                at += not supply[2]
            del block[first:at]
            if block:
                self.firsts[k] = block[0]
                k += 1
            else:
                del self.blocks[k], self.firsts[k]


def place_sorted(batches):
    """Serve the demands of a partition sorted by (market, island, from_date, supplies first)."""
    names = ["market", "island", "kind", "id", "to_date", "teu"]
    part, supplies = None, _Supplies()
    for batch in batches:
        placed = []
        for market, island, kind, id_, end, teu in zip(*(batch.column(name).to_pylist() for name in names)):
            if part != (market, island):
                part, supplies = (market, island), _Supplies()
            if kind == STORED:
                supplies.add([end, id_, teu])
            else:
                placed.extend((market, id_, supply, taken) for supply, taken in supplies.serve(end, teu))
        columns = zip(*placed) if placed else [[]] * 4
        types = [pa.int64(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["market", "demand_id", "supply_id", "teu"])


def open_entries(book: DataFrame, allocations: DataFrame) -> DataFrame:
    """Supplies and demands of a book, without those that were served in full when last posted."""
    served = allocations.where("matched_id is not null").select(F.col("seq").alias("last_seq"))
    return book.where(F.col("type").isin(*SIDES)).join(served, "last_seq", "left_anti").select("market", "type", "id", "from_date", "to_date", "teu")


def best_placement(entries: DataFrame) -> DataFrame:
    """Market, demand, supply and TEU of a placement that serves as much as possible; demands may be split."""
    ship_package()
    kind = F.when(F.col("type") == F.lit("Supply"), F.lit(STORED)).otherwise(F.lit(PROBE))
    events = entries.where("teu > 0").select("market", F.lit("Supply").alias("side"), kind.alias("kind"), "id", "from_date", "to_date", "teu")
    ordered = in_parts(events, book_sizes(events)).repartition("market", "island").sortWithinPartitions(
        "market", "island", "from_date", F.col("kind") != F.lit(STORED), "id"
    )
    return ordered.mapInArrow(place_sorted, PLACEMENT)


def placed_capacity(entries: DataFrame, placement: DataFrame) -> DataFrame:
    """Open demand, open supply and the TEU that a placement serves, per market with an open entry."""
    teu_of = lambda kind: F.sum(F.when(F.col("type") == F.lit(kind), F.col("teu")).otherwise(0)).alias(f"{kind.lower()}_teu")
    placed = placement.groupBy("market").agg(F.sum("teu").alias("placed_teu"))
    return entries.groupBy("market").agg(teu_of("Demand"), teu_of("Supply")).join(placed, "market", "left").fillna(0, ["placed_teu"])
