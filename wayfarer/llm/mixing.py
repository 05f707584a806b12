"""Mixing sources to target weights with a low-discrepancy schedule of equal blocks of words.

Each source's documents are shuffled and laid end to end, and the stream of
words is cut into blocks of equal size. The mix is a sequence of slots, one
block each. Slot ``i`` takes the fractional part of ``i`` times the golden
ratio and looks it up in the cumulative target weights to find its source, so
every stretch of the mix holds the sources in nearly their target shares. The
``k``-th slot of a source takes its ``k``-th block and starts over at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.running import bucket_bits, hash_bucket, with_running_total
from wayfarer.llm.saved import saved
from wayfarer.operators.lookup import broadcast_if_bounded

WORD = r"[^\x20\x09-\x0D]+"
# Words of a block, the unit in which sources are drawn.
BLOCK_WORDS = 32
# A source is repeated at most this often.
MAX_REPEATS = 3
# Sources weigh these in turn, in the order of their names.
WEIGHTS = (1, 2, 3)
GOLDEN = 0.6180339887498949


def word_count(text: Column) -> Column:
    """Words of a text as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source of ``sizes`` (``source, size``): ``source_no, source, source_size, target``.

    Sources in code-point order, null last, take ``weights`` in turn. Targets
    share the total of all sizes by weight; a target stops at ``max_repeats``
    times its source's size and the others share the excess by weight.

    The common level ``target / weight`` of the sources below their limit is
    the largest of the levels found while sources are set to their limits one
    by one, in the order of limit over weight. The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    position = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int"))
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .select(position.alias("source_no"), "source", "source_size", weight.alias("weight"))
        .withColumn("limit", F.col("source_size") * float(max_repeats))
    )
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, onward = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
        .select("source_no", "source", "source_size", "target")
    )


def golden_point(i: Column) -> Column:
    """Fractional part of ``i`` times the golden ratio, in two steps so that large ``i`` keep their precision."""
    high, low = F.shiftright(i, 20), i.bitwiseAND(F.lit((1 << 20) - 1))
    return (high * F.lit(GOLDEN * (1 << 20) % 1) % 1 + low * F.lit(GOLDEN) % 1) % 1


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The slots of the mix: ``slot, source_no, block, repeat``.

    ``targets`` is a written table as ``source_targets`` returns it. A source
    whose slots have used all blocks ``max_repeats`` times gives no more.
    """
    spark = targets.sparkSession
    blocks = F.ceil(F.col("source_size") / block_words)
    # A source's last block is short, so its blocks hold source_size / blocks words on average.
    wanted = F.when(F.col("source_size") > 0, F.col("target") * blocks / F.col("source_size")).otherwise(0.0)
    shares = targets.where("source_size > 0").select("source_no", blocks.alias("blocks"), wanted.alias("wanted"))
    slots = int(round(shares.agg(F.coalesce(F.sum("wanted"), F.lit(0.0))).first()[0]))
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = F.sum("wanted").over(Window.partitionBy())
    ends = shares.withColumn("high", F.sum("wanted").over(upto) / everything).withColumn("low", F.col("high") - F.col("wanted") / everything)
    # The unit interval in cells: a point meets only the sources that reach into its cell.
    cells = 1024
    spans = broadcast_if_bounded(saved(ends.select("source_no", "blocks", "low", "high", F.explode(F.sequence(
        F.greatest(F.floor(F.col("low") * cells) - 1, F.lit(0)), F.least(F.floor(F.col("high") * cells) + 1, F.lit(cells - 1)))).alias("cell")), "mix_shares"))
    step = max(1, 1 << bucket_bits(slots))
    points = spark.range(slots).select(F.col("id").alias("slot"), golden_point(F.col("id")).alias("point"))
    # Neighbouring ends can differ in the last bit, so the later source wins a point that two sources cover.
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") * cells)).join(spans, "cell")
        .where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
        .select("slot", "source_no", "blocks", F.floor(F.col("slot") / step).alias("bucket"), F.lit(1).cast("long").alias("one"))
    )
    ranked = with_running_total(saved(drawn, "mix_slots"), "source_no", "bucket", ["slot"], "one", "rank")
    return (
        ranked.where(F.col("rank") < F.col("blocks") * max_repeats)
        .select("slot", "source_no", (F.col("rank") % F.col("blocks")).alias("block"), F.floor(F.col("rank") / F.col("blocks")).cast("int").alias("repeat"))
    )


def measured(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """``row, doc_id, source, size, shuffled`` of every document, written once; rows are numbered unless ``row`` does so."""
    number = F.monotonically_increasing_id() if row is None else row
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), number.alias("row"))
    return saved(rows.withColumns({"shuffled": F.xxhash64(F.col("doc_id").cast("string"), F.lit("mix"))}), "mix_sizes")


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, row: Column | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mix of ``docs`` (``doc_id, text, source``, others ignored): ``(pieces, sizes, targets)``.

    ``pieces`` has ``slot, row, doc_id, first_word, words, repeat``: the words of
    document ``row`` that a slot takes, from ``first_word`` (0-based) on.
    ``sizes`` is the written table of documents (``row, doc_id, source, size``),
    ``targets`` that of sources.

    Null and empty texts have no words and appear in no piece; a null source
    is a source of its own; repeated rows are separate documents, numbered by
    ``row`` if it is given. An empty
    table gives an empty mix. The same rows give the same mix on every run.
    """
    sizes = measured(docs, row)
    targets = saved(source_targets(sizes), "mix_targets")
    bits = bucket_bits(sizes.count())
    numbered = (
        sizes.where("size > 0").join(broadcast_if_bounded(targets.select("source_no", F.col("source").alias("named"))), F.col("source").eqNullSafe(F.col("named")))
        .select("row", "doc_id", "size", "source_no", "shuffled", hash_bucket(F.col("shuffled"), bits).alias("bucket"))
    )
    placed = with_running_total(saved(numbered, "mix_order"), "source_no", "bucket", ["shuffled", "doc_id", "size", "row"], "size", "start")
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    parts = placed.select("row", "doc_id", "size", "source_no", "start", F.explode(F.sequence(F.floor(F.col("start") / block_words), last)).alias("block"))
    begins = F.greatest(F.col("block") * block_words, F.col("start"))
    parts = parts.select(
        "source_no", "block", "row", "doc_id", (begins - F.col("start")).alias("first_word"),
        (F.least((F.col("block") + 1) * block_words, F.col("start") + F.col("size")) - begins).alias("words"),
    )
    pieces = schedule(targets, block_words).join(parts, ["source_no", "block"]).select("slot", "row", "doc_id", "first_word", "words", "repeat")
    return pieces, sizes, targets


def words_taken(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``, the words the mix takes of it."""
    pieces, sizes, targets = mix(docs)
    taken = pieces.groupBy(F.col("row").alias("taken_row")).agg(F.sum("words").alias("taken"))
    named = broadcast_if_bounded(targets.select(F.col("source").alias("named"), "source_size", "target"))
    return (
        sizes.join(named, F.col("source").eqNullSafe(F.col("named"))).join(taken, F.col("row") == F.col("taken_row"), "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, whole, with the columns of ``docs``.

    A document appears once for each time the mix takes its first word, so
    a source's share follows its target, whether or not rows share a
    ``doc_id`` or have one. Documents without words are never in the mix.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("doc")), "mix_documents")
    pieces, _, _ = mix(rows.select("number", "doc.doc_id", "doc.text", "doc.source"), row=F.col("number"))
    times = pieces.where("first_word = 0").groupBy("row").agg(F.count("*").cast("int").alias("times"))
    copies = rows.join(times, F.col("number") == F.col("row")).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return copies.select("doc.*")
