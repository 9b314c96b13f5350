"""Place documents on shards through a lookup table filled by preference.

Each shard has its own order of preference over the slots of a table whose size
is a prime number.  The shards take turns; each claims its most preferred free
slot, until the table is full.  All shards then hold almost equally many slots,
and when a shard is added or removed, most slots keep their owner.  A document's
hash names its slot, so placing it is one lookup in a small broadcast table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot; ``slots`` must be prime."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shard names must be distinct, and no more than there are slots")
    owner, places = [-1] * slots, []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        places.append([int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    free = slots
    while True:
        for shard, place in enumerate(places):
            while owner[place[0]] >= 0:
                place[0] = (place[0] + place[1]) % slots
            owner[place[0]] = shard
            free -= 1
            if not free:
                return owner


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as rows (slot, shard)."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard")))


def place_documents(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with its columns and ``shard``; a column of that name is replaced.

    Rows with equal keys, nulls among them, lie on one shard.  The text plays no
    part.  The table has ``slots`` rows, whatever the number of documents.
    """
    table = lookup_table(docs.sparkSession, shards, slots).select(F.col("slot").alias("_slot"), F.col("shard").alias("_shard"))
    slot = F.pmod(F.xxhash64(docs[key]), F.lit(slots)).cast("int")
    others = [c for c in docs.columns if c != "shard"]
    return docs.join(F.broadcast(table), slot == F.col("_slot")).select(*(docs[c] for c in others), F.col("_shard").alias("shard"))
