"""Packing documents into training sequences of several lengths.

A document is cut into full windows of the longest context, and what is left
of it is routed to the shortest context tier that holds it. Remainders that
nearly fill a window of their tier open one; all others are laid end to end and
fill the gaps of these windows, longest tier first, then windows of their own.
Windows hold a power of two of tokens and are full, save for the very last one.
Sequences of one tier are dealt into training steps of equally many tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.running import bucket_bits, hash_bucket, with_running_total
from wayfarer.llm.saved import saved
from wayfarer.llm.shingles import in_groups
from wayfarer.llm.tokens import word_ids

# Context tiers: lengths of windows, longest first.
TIERS = (2048, 1024, 512, 256)
# The id that ends every document.
END = 1
# Tokens of a training step.
STEP_TOKENS = 1 << 18


def cut(vocabulary: str, longest: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``doc_id, doc_tokens, start, ids`` for the full windows and the remainder of every document."""
    end = END.to_bytes(4, "little")

    def rows(batches):
        encode = word_ids(vocabulary).encode
        for part, texts in in_groups(batches):
            out = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(texts)):
                ids += end
                out += [(doc_id, len(ids) // 4, at // 4, ids[at : at + 4 * longest]) for at in range(0, len(ids), 4 * longest)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "doc_tokens", "start", "ids"])
        # The worker waits for its next task; what this one needed goes back to the machine.
        pa.default_memory_pool().release_unused()

    return rows


def tier_of(length: int, tiers: tuple[int, ...]) -> int:
    """The shortest tier that holds ``length`` tokens."""
    return min(t for t in tiers if t >= length)


def opening_lengths(counts: dict[int, int], tiers: tuple[int, ...]) -> list[int]:
    """Lengths whose remainders open a window of their tier, the fullest first, as long as the others can fill all gaps."""
    filler, gaps, opening = sum(length * count for length, count in counts.items()), 0, []
    for length in sorted(counts, key=lambda n: (-n / tier_of(n, tiers), -n)):
        filler -= length * counts[length]
        gaps += (tier_of(length, tiers) - length) * counts[length]
        if gaps > filler:
            break
        opening.append(length)
    return opening


def pack(docs: DataFrame, vocabulary: str, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Pieces of documents in their sequences: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset, tier``.

    ``ids`` are the piece's token ids as little-endian 32-bit numbers, ``start``
    is its place in the document and ``offset`` its place in the sequence.
    Every document ends with id 1; a null text is an empty one. Each id lies in
    exactly one piece, and all sequences but one are full. Repeated rows are
    separate documents; other columns are ignored; an empty table gives no pieces.
    """
    longest = max(tiers)
    pieces = docs.select("doc_id", "text").mapInArrow(cut(vocabulary, longest), "doc_id long, doc_tokens long, start long, ids binary")
    pieces = saved(pieces.withColumns({"length": (F.octet_length("ids") / 4).cast("long"), "piece": F.monotonically_increasing_id()}), "pack_pieces")

    rest = F.col("length") < longest
    counts = dict(pieces.where(rest).groupBy("length").count().collect())  # at most a row for each length
    opening = opening_lengths(counts, tiers)
    opens = ~rest | F.col("length").isin(opening) if opening else ~rest
    tier = F.lit(longest)
    for shorter in sorted(tiers, reverse=True)[1:]:
        tier = F.when(F.col("length") <= shorter, shorter).otherwise(tier)
    # Windows have even numbers from their first piece, those of the end-to-end stream odd ones.
    own = pieces.where(opens).select(
        "doc_id", "start", "length", "ids", "doc_tokens", (F.col("piece") * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), tier.cast("int").alias("tier"))

    bits = bucket_bits(sum(counts.values()))
    gap = own.where(F.col("length") < F.col("tier")).select("sequence_id", "length", "tier", (F.col("tier") - F.col("length")).alias("gap"))
    # One line for all gaps, the longest tier first; a tier's windows follow in the order of a hash.
    shuffled = F.xxhash64("sequence_id", F.lit("gap"))
    place = F.lit(longest).cast("long") * (1 << bits) - F.col("tier") * (1 << bits) + F.when(F.lit(bits > 0), hash_bucket(shuffled, bits)).otherwise(0)
    gap = gap.withColumns({"line": F.lit(0), "shuffled": shuffled, "bucket": place})
    gaps = saved(with_running_total(saved(gap, "pack_gaps"), "line", "bucket", ["shuffled", "sequence_id"], "gap", "gap_start"), "pack_gap_line")
    gap_tokens = gaps.agg(F.coalesce(F.sum("gap"), F.lit(0))).first()[0]

    shuffled = F.xxhash64("piece", F.lit("filler"))
    filler = pieces.where(~opens).select("piece", "length", F.lit(0).alias("line"), shuffled.alias("shuffled"), hash_bucket(shuffled, bits).alias("bucket"))
    filler = with_running_total(saved(filler, "pack_fillers"), "line", "bucket", ["shuffled", "piece"], "length", "from")
    filler = filler.select("piece", "from", (F.col("from") + F.col("length")).alias("to"))
    # The line in stretches of one long window: fillers and gaps meet in the stretches that both reach into.
    stretches = lambda low, high: F.explode(F.sequence(F.floor(low / longest), F.floor((high - 1) / longest))).alias("stretch")
    holes = gaps.select("sequence_id", "tier", F.col("length").alias("offset"), "gap_start", (F.col("gap_start") + F.col("gap")).alias("gap_end"))
    holes = holes.select("*", stretches(F.col("gap_start"), F.col("gap_end")))
    within = filler.where(F.col("from") < gap_tokens).select("*", stretches(F.col("from"), F.least("to", F.lit(gap_tokens))))
    low, high = F.greatest("from", "gap_start"), F.least("to", "gap_end")
    filled = within.join(holes, "stretch").where((low < high) & (F.floor(low / longest) == F.col("stretch"))).select(
        "piece", (low - F.col("from")).alias("skipped"), (high - low).alias("taken"), "sequence_id", (F.col("offset") + low - F.col("gap_start")).alias("offset"), "tier")
    # Beyond the gaps the line is cut into long windows.
    beyond = filler.where(F.col("to") > gap_tokens).withColumn("low", F.greatest("from", F.lit(gap_tokens)) - gap_tokens).withColumn("high", F.col("to") - gap_tokens)
    beyond = beyond.select("*", F.explode(F.sequence(F.floor(F.col("low") / longest), F.floor((F.col("high") - 1) / longest))).alias("window"))
    low, high = F.greatest("low", F.col("window") * longest), F.least("high", (F.col("window") + 1) * longest)
    beyond = beyond.select(
        "piece", (low + gap_tokens - F.col("from")).alias("skipped"), (high - low).alias("taken"), (F.col("window") * 2 + 1).alias("sequence_id"),
        (low - F.col("window") * longest).alias("offset"), F.lit(longest).alias("tier"))
    parts = pieces.where(~opens).select("piece", "doc_id", "start", "ids", "doc_tokens").join(filled.union(beyond), "piece")
    parts = parts.select(
        "doc_id", (F.col("start") + F.col("skipped")).alias("start"), F.col("taken").alias("length"),
        F.substring("ids", (F.col("skipped") * 4 + 1).cast("int"), (F.col("taken") * 4).cast("int")).alias("ids"), "doc_tokens", "sequence_id", "offset", "tier")
    return own.union(parts)


def step_groups(pieces: DataFrame, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """``sequence_id, step_tier, step``: sequences dealt into steps of one tier with ``step_tokens`` tokens each.

    ``pieces`` is a written table as ``pack`` returns it; only a tier's last step can hold fewer.
    """
    sequences = pieces.where("offset = 0").select("sequence_id", F.col("tier").alias("step_tier"), F.xxhash64("sequence_id").alias("shuffled"))
    bits = bucket_bits(sequences.count())
    numbered = sequences.withColumns({"bucket": hash_bucket(F.col("shuffled"), bits), "tokens": F.col("step_tier").cast("long")})
    return with_running_total(numbered, "step_tier", "bucket", ["shuffled", "sequence_id"], "tokens", "before").select(
        "sequence_id", "step_tier", F.floor(F.col("before") / step_tokens).alias("step"))


def packed_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Where every piece lies, with a checksum for its ids: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, tier, step``."""
    pieces = pack(docs, vocabulary).withColumn("ids_crc32", F.crc32("ids"))
    pieces = saved(pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier"), "packed_pieces")
    steps = step_groups(pieces).drop("step_tier")
    return pieces.join(steps, "sequence_id").select(*[pieces[c] for c in pieces.columns], "step")
