"""Similarity join of documents on word shingles, as a T-occurrence search.

Two documents with a Jaccard similarity of at least t share at least T = t * n
shingles, n being either one's number. As in DivideSkip, each document's
shingles are divided: rare ones stand for short inverted lists, which are
merged to count a candidate's occurrences, frequent ones for long lists, which
are only probed by binary search for the candidates that remain. With all but
``T - k`` of its shingles in the short lists, a document meets each partner in
at least ``k`` of them; one that meets others less often has no partner. Any
common order of shingles is valid for the division; counts gathered over all
documents put the frequent ones last.

Equal sets are one entry in every list. A list of many similar sets is not
turned into pairs: its members are first compared with the list's smallest
entry, and only sets that are in different components after that are paired.
Two sets meet in many lists; each entry carries those before it, which tell that
a pair has met already.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.components import connected_components
from wayfarer.llm.saved import saved
from wayfarer.llm.shingles import in_groups, scrambled, shingle_sets
from wayfarer.operators.lookup import broadcast_if_bounded

# Of the shingles of a set, the hundredths (and one more) in which it must meet a partner in the short lists.
OCCURRENCES = 4
# The most frequent shingles that are told apart by their counts; all others rank as rare.
FREQUENT = 1 << 18
# Shingles are counted in stretches of about so many; those rarer in a stretch than REPEATED aren't reported.
STRETCH, REPEATED = 2_000_000, 4
# The list of a frequent shingle is dealt out in so many parts.
PARTS = 64
# Of the entries before its own, so many stand beside each entry of a candidate.
BEFORE = 2
# Parity bits of a set: those that go with its entries, and those that pairs are told apart by.
FEW_BITS, MANY_BITS = 1024, 2048


def needed(n: np.ndarray | int, percent: int):
    """Shingles that a set of ``n`` shares with any partner, at least."""
    return -(-n * percent // 100)


def set_key(shingles: np.ndarray) -> int:
    """64-bit hash of a whole set; two of N different sets agree with a probability under N * N / 2 ** 65."""
    return int((scrambled(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)) if len(shingles) else 0


def described(length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of two kinds: ``doc_id, key, n`` for each document; ``shingle, times`` for what recurs in a stretch."""

    def rows(batches):
        seen, held, size = set(), [], 0

        def recurring():
            values, times = np.unique(np.concatenate(held), return_counts=True)
            often = times >= REPEATED
            return pa.RecordBatch.from_arrays([pa.nulls(often.sum(), pa.int64())] * 2 + [pa.nulls(often.sum(), pa.int32()), pa.array(values[often].view(np.int64)), pa.array(times[often])], names)

        names = ["doc_id", "key", "n", "shingle", "times"]
        for part, texts in in_groups(batches):
            sets = shingle_sets(texts, length)
            keys = [set_key(s) for s in sets]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int32()), *[pa.nulls(len(sets), pa.int64())] * 2], names)
            for key, s in zip(keys, sets):
                if key not in seen:
                    seen.add(key)
                    held.append(s)
                    size += len(s)
            if size >= STRETCH:
                yield recurring()
                held, size = [], 0
        if size:
            yield recurring()

    return rows


def ranking(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of ``counts`` (``shingle, times``, a written table), sorted, and the rank of each: the logarithm of its count.

    A histogram tells from which count on there are ``FREQUENT`` of them at most.
    """
    steps = counts.groupBy(F.floor(F.log2("times") * 16).alias("step")).count().orderBy(F.desc("step")).collect()  # under a thousand rows
    total, least = 0, None
    for step, count in steps:
        total += count
        if total > FREQUENT:
            break
        least = step
    top = counts.where(F.floor(F.log2("times") * 16) >= least if least is not None else F.lit(False)).toPandas()
    shingles = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.log2(top["times"].to_numpy(np.float64) + 1).astype(np.int8)[order]


def rarest(s: np.ndarray, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a set that go to the short lists, and their ranks."""
    shingles, ranks = frequent
    keep = len(s) - needed(len(s), percent) + 1 + len(s) * OCCURRENCES // 100
    rank = np.zeros(len(s), np.int8)
    if len(shingles):
        at = np.searchsorted(shingles, s)
        at[at == len(shingles)] = 0
        rank = np.where(shingles[at] == s, ranks[at], 0)
        if rank.any():
            order = np.lexsort((s, rank))
            s, rank = s[order], rank[order]
    return s[:keep], rank[:keep]


def short_lists(length: int, percent: int, frequent) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Entries ``shingle, part, key`` of the short lists of texts; ``frequent`` is a broadcast ranking."""

    def rows(batches):
        seen = set()
        for part, texts in in_groups(batches):
            entries, parts, owners = [], [], []
            for s in shingle_sets(texts, length):
                key = set_key(s)
                if not len(s) or key in seen:
                    continue
                seen.add(key)
                rare, rank = rarest(s, percent, frequent.value)
                entries.append(rare)
                parts.append(np.where(rank > 0, key % PARTS, -1).astype(np.int32))
                owners.append(np.full(len(rare), key))
            if entries:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(entries).view(np.int64)), pa.array(np.concatenate(parts)), pa.array(np.concatenate(owners))], ["shingle", "part", "key"])

    return rows


def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``shingle, times`` of sets (``shingles``), summed up batch by batch."""
    for batch in batches:
        values, times = np.unique(np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(times)], ["shingle", "times"])


def parities(s: np.ndarray, bits: int) -> np.ndarray:
    """Bits that tell whether an odd number of shingles falls to each; two sets differ in as many shingles as bits, at least."""
    return np.packbits(np.bincount((s >> np.uint64(65 - bits.bit_length())).astype(np.int64), minlength=bits) & 1).view(np.int64)


def described_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, n, few, many`` of sets (``key, shingles``): their size and parity bits."""
    for batch in batches:
        sets = [np.frombuffer(s, np.uint64) for s in batch.column("shingles").to_pylist()]
        bits = [pa.array([parities(s, size) for s in sets], pa.list_(pa.int64())) for size in (FEW_BITS, MANY_BITS)]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([len(s) for s in sets], pa.int64()), *bits], ["key", "n", "few", "many"])


def candidate_lists(percent: int, frequent) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Entries ``shingle, key`` of the short lists of sets (``key, shingles``), with the entries before in ``before``."""

    def rows(batches):
        for batch in batches:
            keys = batch.column("key").to_pylist()
            rare = [rarest(np.frombuffer(s, np.uint64), percent, frequent.value)[0].view(np.int64) for s in batch.column("shingles").to_pylist()]
            if keys:
                # The first entries have none before them; the set's own key stands there, which no other set has.
                earlier = [np.lib.stride_tricks.sliding_window_view(np.append(np.full(BEFORE, key), r), BEFORE)[:-1] for key, r in zip(keys, rare)]
                before = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(earlier).ravel()), BEFORE).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rare)), pa.array(np.repeat(keys, [len(r) for r in rare])), before], ["shingle", "key", "before"])

    return rows


def may_be_similar(n_a: str, n_b: str, bits_a: str, bits_b: str, percent: int) -> Column:
    """Whether the sizes and parity bits of two sets allow the similarity."""
    differing = F.aggregate(F.zip_with(bits_a, bits_b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    sizes = (F.col(n_a) * 100 >= F.col(n_b) * percent) & (F.col(n_b) * 100 >= F.col(n_a) * percent)
    return sizes & (differing * (100 + percent) <= (F.col(n_a) + F.col(n_b)) * (100 - percent))


def similar(percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of pairs ``a, b, set_a, set_b`` those similar enough, as ``a, b``: one set's shingles are probed in the other."""

    def rows(batches):
        for batch in batches:
            keep = []
            sets_a, sets_b = batch.column("set_a"), batch.column("set_b")
            for i in range(batch.num_rows):
                a, b = np.frombuffer(sets_a[i].as_buffer(), np.uint64), np.frombuffer(sets_b[i].as_buffer(), np.uint64)
                at = np.searchsorted(b, a)
                at[at == len(b)] = 0
                both = int((b[at] == a).sum())
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows


def sets_of(docs: DataFrame, keys: DataFrame, reps: DataFrame, length: int) -> DataFrame:
    """``key, shingles`` of the wanted ``keys``, from the text of one document for each.

    Other texts under the same ``doc_id`` are left out.
    """

    def rows(batches):
        seen = set()
        for part, texts in in_groups(batches):
            found = {}
            for key, s in zip(part.column("key").to_pylist(), shingle_sets(texts, length)):
                if key not in seen and set_key(s) == key:
                    seen.add(key)
                    found[key] = s.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], ["key", "shingles"])

    wanted = saved(keys.join(reps, "key").select("key", F.col("rep").alias("wanted_id")), "join_wanted")
    texts = docs.join(broadcast_if_bounded(wanted), F.col("doc_id") == F.col("wanted_id")).select("key", "text")
    return texts.mapInArrow(rows, "key long, shingles binary")


def checked(pairs: DataFrame, about: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar; whole sets are fetched only where parity bits (``about``) allow it."""
    side = lambda df, key, *columns: df.select(F.col("key").alias(key), *[F.col(c).alias(f"{c}_{key}") for c in columns])
    near = pairs.join(side(about, "a", "n", "many"), "a").join(side(about, "b", "n", "many"), "b").where(may_be_similar("n_a", "n_b", "many_a", "many_b", percent))
    near = saved(near.select("a", "b"), "join_near")
    sets = sets.join(near.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "key", "left_semi")
    both = near.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
    return both.select("a", "b", F.col("shingles_a").alias("set_a"), F.col("shingles_b").alias("set_b")).mapInArrow(similar(percent), "a long, b long")


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Groups of similar documents: ``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked when the Jaccard similarity of their sets of
    ``length``-word shingles is at least ``percent`` hundredths; a component
    is all that links reach, named by its smallest ``doc_id``. Documents with
    fewer words have one shingle, their whole sequence; without words or text
    a document has no shingles and no links. Repeated rows give repeated rows
    of the result; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    seen = saved(docs.mapInArrow(described(length), "doc_id long, key long, n int, shingle long, times long"), "join_sets")
    members = seen.where("n is not null").select("doc_id", "key", "n")
    reps = members.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("rep"), F.min("n").alias("n"))

    counts = saved(seen.where("times is not null").groupBy("shingle").agg(F.sum("times").alias("times")), "join_counts")
    frequent = spark.sparkContext.broadcast(ranking(counts))
    # Without nulls both uses of the entries are one exchange.
    entries = docs.mapInArrow(short_lists(length, percent, frequent), "shingle long not null, part int not null, key long not null").repartition("shingle", "part")
    parts = entries.groupBy("shingle", "part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    # Most lists have one entry and one part; they end here.
    parts = parts.where("part >= 0 or first < last")
    several = parts.groupBy("shingle").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first < last").select("shingle")
    shared = entries.join(parts.select("shingle", "part").join(several, "shingle"), ["shingle", "part"]).select("key", "shingle")
    least_partner = F.ceil(F.col("n") * percent / 100)
    meeting = shared.distinct().groupBy("key").count().join(reps, "key").where(F.col("count") > F.floor(least_partner * OCCURRENCES / 100)).select("key")
    sets = saved(sets_of(docs, meeting, reps, length), "join_candidates")

    # The sets that can have a partner are divided anew, by exact counts among them.
    counts = saved(sets.mapInArrow(counted, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times")).where("times > 2"), "join_counts")
    frequent = spark.sparkContext.broadcast(ranking(counts))
    about = saved(sets.mapInArrow(described_sets, "key long, n long, few array<long>, many array<long>"), "join_about")
    entries = saved(sets.mapInArrow(candidate_lists(percent, frequent), "shingle long, key long, before array<long>"), "join_entries")
    first = entries.groupBy("shingle").agg(F.min("key").alias("first"), F.count("*").alias("members")).where("members > 1")
    lists = saved(entries.join(first, "shingle").where("key <> first"), "join_lists")
    links = saved(checked(lists.select(F.col("key").alias("a"), F.col("first").alias("b")).distinct(), about, sets, percent), "join_links")
    groups = connected_components(links)

    # What is still apart: members of a list outside the group of its first entry, with all others that aren't in their group.
    named = lists.where("members > 2").join(about.select("key", "n", "few"), "key")
    named = named.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("group", F.coalesce("component", "key")).drop("component")
    named = named.join(groups.select(F.col("node").alias("first"), F.col("component").alias("first_group")), "first", "left")
    named = saved(named.select("shingle", "key", "n", "few", "before", "group", (F.col("group") != F.coalesce("first_group", "first")).alias("apart")), "join_named")
    one, other = (named.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in named.columns[1:]]) for side in "ab")
    new = (F.col("group_a") != F.col("group_b")) & (~F.col("apart_b") | (F.col("key_a") < F.col("key_b")))
    # A pair that has an entry in common before this one has met there.
    met = one.where("apart_a").join(other, "shingle").where(new & ~F.arrays_overlap("before_a", "before_b") & may_be_similar("n_a", "n_b", "few_a", "few_b", percent))
    more = checked(met.select(F.least("key_a", "key_b").alias("a"), F.greatest("key_a", "key_b").alias("b")).distinct(), about, sets, percent)
    groups = connected_components(links.union(more))

    keyed = reps.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("group", F.coalesce("component", "key"))
    keyed = saved(keyed.select("key", "rep", "group"), "join_groups")
    smallest = keyed.groupBy("group").agg(F.min("rep").alias("component_id"))
    named = keyed.join(smallest, "group").select(F.col("key").alias("set_key"), "component_id")
    found = members.join(named, (F.col("key") == F.col("set_key")) & (F.col("n") > 0), "left")
    return found.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near-duplicates: of each group of similar documents the one with the smallest ``doc_id`` stays.

    Documents without words are in no group and all stay. Of rows that share a
    ``doc_id`` each different text stays if one of them does; equal texts stay
    once. Rows without a ``doc_id`` are told apart by their texts and come after
    all others.
    """
    # Ids of this range are above all that number documents.
    own = F.coalesce("doc_id", F.lit(1 << 62) + F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1 << 62)))
    rows = docs.withColumn("_own_id", own)
    groups = saved(similar_groups(rows.select(F.col("_own_id").alias("doc_id"), "text"), length, percent), "join_result")
    by_id = groups.groupBy("doc_id").agg(F.count("*").alias("times"), F.max(F.col("doc_id") == F.col("component_id")).alias("stays"), F.max("n_shingles").alias("n"))
    dropped = by_id.where(~F.col("stays")).select(F.col("doc_id").alias("_dropped_id"))
    kept = rows.join(broadcast_if_bounded(dropped), F.col("_own_id") == F.col("_dropped_id"), "left_anti")
    repeated = by_id.where(F.col("stays") & (F.col("times") > 1) & ((F.col("n") > 0) | (F.col("doc_id") < 1 << 62))).select(F.col("doc_id").alias("_repeated_id"))
    if repeated.isEmpty():
        return kept.drop("_own_id")
    again = F.col("_own_id") == F.col("_repeated_id")
    return kept.join(repeated, again, "left_anti").union(kept.join(repeated, again, "left_semi").dropDuplicates(["_own_id", "text"])).drop("_own_id")
