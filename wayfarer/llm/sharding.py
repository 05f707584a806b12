"""Sharding documents on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring, and a document goes to
the next point clockwise from the hash of its text, so copies of a text go
together. Loads are bounded: a shard takes no more rows than its even share,
and what overflows continues clockwise to the next shard with room. Sizes are
then balanced whatever the keys, and only overflowing rows leave their place.

All rows of one arc (between two neighbouring points) meet the shards in the
same order, so the bounded loads are settled on the number of rows per arc, a
table of fixed size; each row then finds its shard by its rank in its arc.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.running import bucket_bits, hash_bucket, with_running_total
from wayfarer.llm.saved import saved

# The ring has 2 ** RING_BITS places.
RING_BITS = 16
# Virtual nodes of each shard.
POINTS_PER_SHARD = 128


def ring_points(shards: int, points_per_shard: int = POINTS_PER_SHARD) -> list[tuple[int, int]]:
    """``(place, shard)`` of every virtual node, by place; of two nodes on one place the lower shard stays."""
    taken: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points_per_shard):
            digest = hashlib.sha256(f"{shard}/{point}".encode()).digest()
            taken.setdefault(int.from_bytes(digest[:8], "big") % (1 << RING_BITS), shard)
    return sorted(taken.items())


def bounded_loads(rows: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(arc, first, last, shard, slot)``: rows ``first`` to ``last - 1`` of ``arc`` go to ``shard``, from its ``slot`` on.

    ``rows`` and ``owners`` give each arc's row count and shard. First every
    shard takes rows of its own arcs, in ring order, up to its even share; the
    overflow then moves on clockwise, one shard at a time.
    """
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, pieces = [0] * shards, []
    waiting = [(arc, 0, arc) for arc in range(len(rows)) if rows[arc]]  # arc, first row without a shard, node to try
    while waiting:
        overflow = []
        for arc, first, node in waiting:
            shard = owners[node]
            take = min(rows[arc] - first, room[shard] - filled[shard])
            if take:
                pieces.append((arc, first, first + take, shard, filled[shard]))
                filled[shard] += take
            if first + take < rows[arc]:
                node = next(n % len(owners) for n in range(node + 1, node + 1 + len(owners)) if filled[owners[n % len(owners)]] < room[owners[n % len(owners)]])
                overflow.append((arc, first + take, node))
        waiting = overflow
    return pieces


def inline_rows(spark, columns: list[str], rows: list[tuple[int, ...]]) -> DataFrame:
    """A small table of whole numbers as literals of the query."""
    values = ", ".join("(" + ", ".join(f"{v}L" for v in row) + ")" for row in rows)
    table = spark.sql(f"SELECT * FROM VALUES {values or '(' + ', '.join('0L' for _ in columns) + ')'} AS t({', '.join(columns)})")
    return table if rows else table.limit(0)


def key_place(text: Column) -> Column:
    """Place of a text on the ring; null and empty texts share one."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - RING_BITS)


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the UTF-8 length of the text plus 1 and ``text_crc32`` its
    unsigned checksum (null for a null text). Shards hold numbers of rows that
    differ by one at most (``law`` is ``rows``), and ``slot`` numbers a shard's
    rows from 0 without gaps. ``grown_shard`` is null: with one more shard
    overflowing rows may move between old shards too.

    Copies of a text lie together unless they overflow a shard; repeated rows
    are separate rows. Other columns of ``docs`` are ignored. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    points = ring_points(shards)
    # Arc n ends at point n; places beyond the last point belong to the first.
    starts = [0] + [place + 1 for place, _ in points[:-1]]
    spans = [(arc, start, place) for arc, (start, (place, _)) in enumerate(zip(starts, points)) if start <= place]
    if points[-1][0] + 1 < 1 << RING_BITS:
        spans.append((0, points[-1][0] + 1, (1 << RING_BITS) - 1))
    # One row for each place of the ring: bounded by RING_BITS.
    places = inline_rows(spark, ["arc", "low", "high"], spans).select("arc", F.explode(F.sequence("low", "high")).alias("place"))
    keyed = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), key_place(F.col("text")).alias("place"),
        F.xxhash64(F.col("doc_id").cast("string"), F.lit("shard")).alias("shuffled"), F.monotonically_increasing_id().alias("row"),
    )
    keyed = saved(keyed.join(F.broadcast(places), "place").drop("place"), "shard_keys")
    counts = dict(keyed.groupBy("arc").count().collect())  # at most one row a virtual node
    pieces = bounded_loads([counts.get(arc, 0) for arc in range(len(points))], [shard for _, shard in points], shards)
    bits = bucket_bits(sum(counts.values()))
    bucketed = keyed.withColumns({"bucket": hash_bucket(F.col("shuffled"), bits), "one": F.lit(1).cast("long")})
    ranked = with_running_total(bucketed, "arc", "bucket", ["shuffled", "doc_id", "size", "text_crc32", "row"], "one", "rank")
    # One row for each arc, and one more for each time a shard fills up.
    plan = F.broadcast(inline_rows(spark, ["piece_arc", "first", "last", "shard", "start"], pieces))
    inside = (F.col("arc") == F.col("piece_arc")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    return ranked.join(plan, inside).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        (F.col("start") + F.col("rank") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
