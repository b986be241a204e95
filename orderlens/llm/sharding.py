"""Even, stable placement of rows on shards through a lookup table.

Every shard has its own order of preference over the slots of a table of prime
size.  Shards take turns, each claiming the first slot in its order that is still
free.  Loads differ by at most one slot, and a changed list of shards moves few rows.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that holds each slot; `slots` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be prime")
    place = [xxhash.xxh64_intdigest(s, 1) % slots for s in shards]
    skip = [xxhash.xxh64_intdigest(s, 2) % (slots - 1) + 1 for s in shards]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + skip[shard]) % slots
            table[place[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def assign_shards(docs: DataFrame, shards: list[str], *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (row, slot, shard): every row of `docs` as a struct, and its place.

    Rows with equal ids share a shard; rows without an id are spread by their
    text.  The table is broadcast: it has 65,537 rows whatever the input, so no
    row of `docs` moves.  An empty table gives an empty result.
    """
    table = docs.sparkSession.createDataFrame(pa.table({
        "slot": pa.array(range(SLOTS), pa.int32()), "shard": [shards[i] for i in lookup_table(shards)]}))
    code = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    placed = docs.select(F.struct("*").alias("row"), F.pmod(code, F.lit(SLOTS)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("row", "slot", "shard")
