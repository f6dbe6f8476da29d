"""Stable placement of documents on shards by a permutation-filled lookup table.

Every shard has its own preference order of the table's slots. The shards take turns, each
claiming the first slot of its order that is still free, until the table is full. So
shards get equally many slots, and adding or removing one moves few documents.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.tables import read

SHARDS = 64
#: Slots for each shard at least: the more, the more even the shards.
SLOTS_PER_SHARD = 100
#: Above this the table would no longer be small enough to broadcast.
MOST_SHARDS = 50_000
FNV_START, FNV_FACTOR = 0xCBF29CE484222325, 0x100000001B3


def prime_from(n: int) -> int:
    """The smallest prime that is ``n`` or more."""
    while n < 2 or any(n % d == 0 for d in range(2, isqrt(n) + 1)):
        n += 1
    return n


def name_hash(name: str) -> int:
    """FNV-1a with a final mix, the same in every Python process."""
    h = FNV_START
    for b in name.encode():
        h = (h ^ b) * FNV_FACTOR % 2**64
    h = (h ^ h >> 33) * 0xFF51AFD7ED558CCD % 2**64
    return h ^ h >> 33


def claimed_slots(shards: list[str]) -> list[int]:
    """The shard number in each slot of the table."""
    size = prime_from(SLOTS_PER_SHARD * len(shards))
    at = [name_hash("offset " + s) % size for s in shards]
    skip = [name_hash("skip " + s) % (size - 1) + 1 for s in shards]
    table, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % size
            table[at[shard]] = shard
            free -= 1
            if not free:
                return table


def place(docs: DataFrame, shards: list[str], key: str = "doc_id") -> DataFrame:
    """The shard of every document: (key, slot, shard).

    Placement depends on the key alone, so a source with very many documents spreads over
    all shards, and repeated rows go to one shard. Rows without a key share a slot. The
    table has about 100 rows a shard, whatever the number of documents.
    """
    if not 0 < len(set(shards)) == len(shards) <= MOST_SHARDS:
        raise ValueError(f"1 to {MOST_SHARDS} different shard names are needed")
    slots = claimed_slots(shards)
    table = docs.sparkSession.createDataFrame([(i, shards[s]) for i, s in enumerate(slots)], "slot int, shard string")
    rows = docs.select(key, F.pmod(F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit(""))), F.lit(len(slots))).cast("int").alias("slot"))
    return rows.join(F.broadcast(table), "slot").select(key, "slot", "shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training shard of all documents, of 64."""
    return place(read(spark, tables_dir, "documents"), [f"shard-{i:05d}" for i in range(SHARDS)])
