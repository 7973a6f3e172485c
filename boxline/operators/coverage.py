"""How many stored entries could take each request, without building the pairs.

An entry can take a request when it is at most as large in three numbers: its
start, its end counted backwards and its TEU counted backwards.  To count such
entries, the rows of a book are cut into blocks of equal size in each of the
three orders, entries before requests where numbers are equal.  An entry then
precedes a request in one of four ways, each of which is counted once:

* both are in the same block of starts,
* the entry's block of starts is earlier, and both share a block of ends,
* both its blocks are earlier, and they share a block of TEU,
* all three blocks are earlier: totals per combination of blocks answer this.

Books too large for one task are cut this way by Spark, as often as it takes;
the parts are small books of the same kind.  Inside a task numpy does the same.
"""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.operators.matching import probes, sorted_runs
from boxline.util import cut_lineage, ship_package

#: Rows of one part of a book that a task counts at a time.
PART_ROWS = 100_000
#: Blocks per order of the largest book that Spark cuts; their combinations must fit into a part.
BLOCKS = 32
#: Most blocks per order inside a task.
TASK_BLOCKS = 64

ORDERS = ["start", "end", "size"]
ROW = ["part", "request", *ORDERS, "candidates", "candidate_teu", "max_teu"]


def preceding(asked: np.ndarray, numbers: list[np.ndarray], weights: list[np.ndarray]) -> list[np.ndarray]:
    """For each request, totals over the entries that are at most as large in all three numbers.

    ``asked`` tells requests from entries.  ``weights`` are counts, sums and
    maxima; they are added, added and compared, and are 0 where nothing precedes.
    """
    count = len(asked)
    blocks = min(TASK_BLOCKS, math.isqrt(count // 2) + 1)
    ranks = []
    for values in numbers:
        rank = np.empty(count, np.int64)
        rank[np.lexsort((asked, values))] = np.arange(count)
        ranks.append(rank)
    block = [rank * blocks // count for rank in ranks]
    entries = ~asked

    found = []
    for values, combine in zip(weights, (np.add, np.add, np.maximum)):
        # The first plane stays empty, so a request's own place holds what is in earlier blocks.
        cube = np.zeros((blocks + 1,) * 3, np.int64)
        combine.at(cube, tuple(b[entries] + 1 for b in block), values[entries])
        for axis in range(3):
            combine.accumulate(cube, axis=axis, out=cube)
        totals = np.zeros(count, np.int64)
        totals[asked] = cube[tuple(b[asked] for b in block)]
        found.append(totals)

    for shared in range(3):
        keys = [*block[:shared], *ranks[shared:]]
        # Entries with the largest maximum first: the first that precedes a request has its maximum.
        order = np.lexsort((-weights[2], block[shared]))
        for rows in np.split(order, np.searchsorted(block[shared][order], np.arange(1, blocks))):
            own, asking = rows[entries[rows]], rows[asked[rows]]
            if len(own) and len(asking):
                before = np.logical_and.reduce([key[own] < key[asking, None] for key in keys])
                found[0][asking] += before @ weights[0][own]
                found[1][asking] += before @ weights[1][own]
                largest = np.where(before.any(axis=1), weights[2][own][before.argmax(axis=1)], 0)
                found[2][asking] = np.maximum(found[2][asking], largest)
    return [totals[asked] for totals in found]


def _count_parts(batches):
    """Count the parts of books in a partition sorted by part."""
    for _, rows in groupby(sorted_runs(batches, ["part"]), key=lambda run: run[0]):
        part = pa.Table.from_batches([batch for _, batch in rows]).combine_chunks()
        asked = part.column("request").is_valid().to_numpy()
        if asked.any():
            numbers, weights = ([part.column(name).to_numpy() for name in names] for names in (ORDERS, ROW[-3:]))
            requests = part.column("request").drop_null().combine_chunks()
            yield pa.RecordBatch.from_arrays([requests, *map(pa.array, preceding(asked, numbers, weights))], ["request", *ROW[-3:]])


def _cut(rows: DataFrame, sizes: DataFrame, blocks: int, part_rows: int) -> DataFrame:
    """Cut the parts listed in ``sizes`` into smaller ones with the same totals for each request."""
    rows = rows.join(sizes, "part")
    for order in ORDERS:
        # Equal numbers may fill many blocks, so all columns that tell rows apart take part.
        ordered = rows.repartitionByRange(blocks, "part", order, F.col("request").isNotNull(), F.xxhash64("request", *ORDERS))
        rows = ordered.withColumn(f"{order}_block", F.spark_partition_id().cast("bigint"))
    rows = cut_lineage(rows, "book-blocks")
    shares = F.ceil(2 * F.col("rows") / part_rows)
    # A request reads one block less: only what lies in earlier blocks precedes it.
    start, end, size = (F.col(f"{order}_block") - F.col("request").isNotNull().cast("bigint") for order in ORDERS)

    def part(kind: str, number, *numbers):
        return F.struct(F.concat_ws("/", "part", F.lit(kind), number.cast("string")).alias("part"), *(n.alias(o) for n, o in zip(numbers, ORDERS)))

    strips = [
        part("start", F.col("start_block"), F.col("start"), F.col("end"), F.col("size")),
        part("end", F.col("end_block"), start, F.col("end"), F.col("size")),
        part("size", F.col("size_block"), start, end, F.col("size")),
    ]
    share = part("earlier", F.pmod(F.xxhash64("request"), shares), start, end, size)
    own = F.when(F.col("request").isNull(), F.array(*strips)).otherwise(F.array(*strips, share))
    dealt = rows.select("request", *ROW[-3:], F.explode(own).alias("to")).select("to.*", "request", *ROW[-3:])

    keys = ["part", "rows", *(f"{order}_block" for order in ORDERS)]
    totals = rows.where("request is null").groupBy(*keys).agg(
        F.sum("candidates").alias("candidates"), F.sum("candidate_teu").alias("candidate_teu"), F.max("max_teu").alias("max_teu"),
    )
    copies = totals.withColumn("share", F.explode(F.sequence(F.lit(0).cast("bigint"), shares - 1)))
    blocks_of = [F.col(f"{order}_block") for order in ORDERS]
    earlier = copies.select(part("earlier", F.col("share"), *blocks_of).alias("to"), *ROW[-3:]).select("to.*", F.lit(None).cast("bigint").alias("request"), *ROW[-3:])
    return dealt.select(*ROW).unionByName(earlier.select(*ROW))


def candidate_counts(keyed: DataFrame, book: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Number, total and largest TEU of the entries that could take each keyed request.

    Without any, the first two are 0 and the largest is null.
    """
    ship_package()
    asked = probes(keyed).select(
        F.concat_ws("/", "market", "side").alias("part"), F.col("seq").alias("request"),
        F.col("from_date").alias("start"), F.expr("~to_date").alias("end"), F.expr("~teu").alias("size"),
        *(F.lit(0).cast("bigint").alias(name) for name in ROW[-3:]),
    )
    entries = book.dropna(subset=["market", "type", "from_date", "to_date", "teu"]).groupBy("market", "type", "from_date", "to_date", "teu").agg(
        F.count(F.lit(1)).alias("candidates")
    )
    stored = entries.select(
        F.concat_ws("/", "market", "type").alias("part"), F.lit(None).cast("bigint").alias("request"),
        F.col("from_date").alias("start"), F.expr("~to_date").alias("end"), F.expr("~teu").alias("size"),
        "candidates", (F.col("candidates") * F.col("teu")).alias("candidate_teu"), F.col("teu").alias("max_teu"),
    )
    rows = stored.unionByName(asked.select(*ROW))
    while True:
        sizes = rows.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > part_rows)
        largest, total = sizes.agg(F.max("rows"), F.sum("rows")).first()
        if largest is None:
            break
        rows = rows.join(sizes, "part", "left_anti").unionByName(_cut(rows, sizes, math.ceil(total * BLOCKS / largest), part_rows))
    counted = rows.repartition("part").sortWithinPartitions("part").mapInArrow(
        _count_parts, "request bigint, candidates bigint, candidate_teu bigint, max_teu bigint"
    )
    totals = counted.groupBy(F.col("request").alias("seq")).agg(
        F.sum("candidates").alias("candidates"), F.sum("candidate_teu").alias("candidate_teu"), F.max("max_teu").alias("max_teu"),
    )
    return keyed.select("seq", "market").join(totals, "seq").select(
        "seq", "market", "candidates", "candidate_teu", F.when(F.col("candidates") > 0, F.col("max_teu")).alias("max_teu")
    )
