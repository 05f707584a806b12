"""Near-duplicate vectors found by sorted projection passes.

Each pass draws random planes and orders the vectors of a label by the sides of
the planes they lie on, read as one number. Vectors that point the same way
share a long beginning of it and come to lie close together, so comparing each
vector with a window of neighbours finds most links; other planes in the next
pass find others. Linked vectors are united across the passes.

Planes tell vectors apart only as far as these point different ways. So every
pass also notes, for each vector, how many planes parted it from the ends of its
window: whatever lies on the same side of all of these was compared with it.
Vectors whose passes don't yet add up to near certainty get more of them, and
those that are too much alike for that are compared in full, in blocks. A link
needs only one of its vectors to be certain, so only the others go on.

A window is bounded, a crowd of similar vectors is not. So windows only settle
which vectors belong together, and the links of each vector are then counted
exactly against its whole component, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.components import connected_components
from wayfarer.llm.saved import saved
from wayfarer.operators.lookup import broadcast_if_bounded

# Neighbours on either side that a vector is compared with in each pass.
WINDOW = 32
# Planes of a pass; the sides fit a positive 64-bit number.
PLANES = 60
# A linked pair at the threshold may be missed by all passes with this probability.
MISSED = 1e-6
# Vectors that need more further passes than this, and than their label has blocks, are compared in full.
MOST_PASSES = 32
# They are compared in blocks of about so many vectors.
FULL_BLOCK = 2048
# Vectors of a component are compared in blocks of about so many.
BLOCK = 256


def same_side(similarity: float) -> float:
    """How likely two vectors of this cosine lie on the same side of a random plane."""
    return 1 - math.acos(similarity) / math.pi


def passes_needed(rows: int, similarity: float, window: int = WINDOW, planes: float | None = None) -> int:
    """Passes after which a pair just similar enough was within a window of each other in one of them, among ``rows`` vectors.

    ``planes`` is how many planes part a vector from the ends of its window.
    Without it, planes are taken to halve the vectors.
    """
    if rows <= window + 1:
        return 1
    if planes is None:
        planes = 1 + math.log2(rows / window)
    met = same_side(similarity) ** planes
    return math.ceil(math.log(MISSED) / math.log(1 - min(met, 0.9)))


def parting_planes(sides: np.ndarray, groups: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """How many planes part each sorted vector from those ``window`` places before and after it.

    More than ``PLANES`` if they lie on the same sides of all, 0 where its group
    ends before. The first and last ``window`` vectors are left out.
    """
    differ = sides[window:] ^ sides[:-window]
    # The exponent tells the first plane that differs; clearing bits after it keeps rounding from raising it.
    planes = PLANES + 1 - np.frexp((differ & ~(differ >> 1)).astype(float))[1]
    planes = np.where((groups[window:] == groups[:-window]).all(axis=1), planes, 0)
    return np.maximum(planes[window:], planes[:-window])


def units(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of length one; shorter ones are filled up with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.maximum(abs(out).max(axis=1, initial=0), np.finfo(float).tiny)[:, None]
    return out / np.linalg.norm(out, axis=1)[:, None]


def projected(turns: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every vector once for each pass of its label, with the side of each plane it lies on; ``turns`` passes went before."""

    def rows(batches):
        for whole in batches:
            passes = whole.column("passes").to_numpy()
            for turn in range(passes.max(initial=0)):
                batch = whole.filter(pa.array(passes > turn))
                vectors = units(batch.column("vector"))
                planes = np.random.default_rng([turns + turn, vectors.shape[1]]).standard_normal((vectors.shape[1], PLANES))
                sides = (vectors @ planes > 0) @ (1 << np.arange(PLANES - 1, -1, -1, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sides), turn, np.int32)), *(batch.column(c) for c in ("label", "width")), pa.array(sides), *(batch.column(c) for c in ("id", "vector"))], ["turn", "label", "width", "sides", "id", "vector"])

    return rows


def all_links(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Links ``a, b`` that tie together what any links between the vectors of a table do."""

    def found(cell: pa.Table) -> pa.Table:
        vectors, ids = units(cell.column("vector").combine_chunks()), cell.column("id").to_numpy()
        group, links = np.arange(len(ids)), []
        for start in range(0, len(ids), BLOCK):
            near = vectors[start : start + BLOCK] @ vectors.T >= similarity
            for i in np.flatnonzero(near.sum(axis=1) > 1):
                others, own = np.flatnonzero(near[i]), group[start + i]
                others = others[group[others] != own]
                if len(others):
                    joined, first = np.unique(group[others], return_index=True)
                    links += [(ids[start + i], ids[other]) for other in others[first]]
                    group[np.isin(group, joined)] = own
        return pa.table([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return found


def spanning(pairs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The pairs that first tie two sets of nodes together: enough to reach all that the pairs reach."""
    parent: dict[int, int] = {}

    def root(x):
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for a, b in pairs:
        x, y = root(a), root(b)
        if x != y:
            parent[x] = y
            kept.append((a, b))
    return kept


def neighbours(similarity: float, window: int = WINDOW) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links ``a, b`` between sorted vectors at most ``window`` places apart, and for each vector ``a`` the ``planes`` that part it from the ends of its window."""

    def rows(batches):
        # Twice the window is held, so that each vector is seen once with both ends of its window.
        held = 2 * window
        ids, sides, groups, vectors = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, 3), np.int64), np.empty((0, 0))
        for batch in batches:
            new = units(batch.column("vector"))
            width = max(new.shape[1], vectors.shape[1])
            vectors = np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (vectors[-held:], new)])
            groups = np.concatenate([groups[-held:], np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("turn", "label", "width")], axis=1)])
            ids, sides = (np.concatenate([old[-held:], batch.column(c).to_numpy()]) for old, c in ((ids, "id"), (sides, "sides")))
            found = []
            for apart in range(1, min(window, len(ids) - 1) + 1):
                near = np.einsum("ij,ij->i", vectors[apart:], vectors[:-apart]) >= similarity
                near &= (groups[apart:] == groups[:-apart]).all(axis=1)
                found += zip(ids[apart:][near].tolist(), ids[:-apart][near].tolist())
            links = spanning(found)
            yield pa.RecordBatch.from_arrays([*(pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)), pa.nulls(len(links), pa.int32())], ["a", "b", "planes"])
            planes = parting_planes(sides, groups, window)
            seen = ids[window : window + len(planes)]
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.nulls(len(seen), pa.int64()), pa.array(planes.astype(np.int32))], ["a", "b", "planes"])

    return rows


def link_counts(similarity: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``id, others`` from rows sorted by ``component, low, high``: what each vector links to between two blocks of its component."""

    def counted(cell: pa.Table):
        vectors, blocks = units(cell.column("vector").combine_chunks()), cell.column("block").to_numpy()
        ids, copies = cell.column("id").to_numpy(), cell.column("copies").to_numpy()
        low, high = cell.column("low")[0].as_py(), cell.column("high")[0].as_py()
        one, other = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
        near = vectors[one] @ vectors[other].T >= similarity
        if low == high:
            np.fill_diagonal(near, False)
            return ids[one], near @ copies[other]
        return np.concatenate([ids[one], ids[other]]), np.concatenate([near @ copies[other], copies[one] @ near])

    def rows(batches):
        held: list[pa.RecordBatch] = []

        def cells(last: bool):
            table = pa.Table.from_batches(held)
            keys = np.stack([table.column(c).to_numpy() for c in ("component", "low", "high")], axis=1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            done = [counted(table.slice(s, e - s)) for s, e in zip(starts, starts[1 : None if last else -1])]
            held[:] = [] if last else table.slice(starts[-2]).to_batches()
            return [pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*done)], ["id", "others"])] if done else []

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                yield from cells(False)
        if held:
            yield from cells(True)

    return rows


def similar_vectors(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Vectors of one label are linked when their cosine is at least
    ``similarity``; ``component_id`` is the smallest ``vec_id`` that links reach
    and ``kept`` marks the row that carries it. Vectors without a label, null
    vectors, zero vectors, and those with null or non-finite components have no
    links, nor do vectors of different lengths. Copies are handled as one
    vector and counted as often as they occur. Other columns are ignored.
    """
    # Single precision is kept as it is, since rows are half as long that way; cosines are computed in double precision.
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast(kind).alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    keys = [F.xxhash64("label", "vector").alias("key"), F.hash("vector", "label").alias("check")]
    members = usable.select("vec_id", *keys)
    distinct = usable.select("*", *keys).groupBy("key", "check").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min("label").alias("label"), F.min_by("vector", "vec_id").alias("vector"))
    distinct = saved(distinct.withColumn("width", F.size("vector")), "vector_copies")

    first = F.udf(lambda rows: passes_needed(rows, similarity), "int")
    plan = saved(distinct.groupBy("label", "width").agg(F.count("*").alias("rows")).where("rows > 1").withColumn("passes", first("rows")), "vector_plan")
    left = distinct.select("id", "label", "width", "vector", F.lit(0.0).alias("missed"))
    order = ["turn", "label", "width", "sides", "id"]
    links, turns = [], 0
    # The first passes are as many as evenly spread vectors need, the second as many as the first ones showed to be missing.
    for _ in range(2):
        planned = left.join(broadcast_if_bounded(plan), ["label", "width"])
        passes = planned.where("passes > 0").select("id", "label", "width", "vector", "passes").mapInArrow(projected(turns), f"turn int, label long, width int, sides long, id long, vector {kind}")
        met = saved(passes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(neighbours(similarity), "a long, b long, planes int"), "vector_passes")
        links.append(met.where("b is not null").select("a", "b"))
        # The logarithm of how likely a link of the vector escaped all its passes.
        escaped = F.log1p(-F.least(F.pow(F.lit(same_side(similarity)), "planes"), F.lit(1 - MISSED / 2)))
        parted = met.where(f"b is null and planes <= {PLANES}").groupBy(F.col("a").alias("id")).agg(F.sum(escaped).alias("now"))
        left = planned.join(parted, "id", "left").withColumn("missed", F.col("missed") + F.coalesce("now", F.lit(0.0))).where(F.col("missed") > math.log(MISSED))
        more = F.ceil(F.col("passes") * (math.log(MISSED) - F.col("missed")) / F.col("now"))
        bounded = F.when(more <= F.greatest(F.ceil(F.col("rows") / FULL_BLOCK), F.lit(MOST_PASSES)), more)
        left = saved(left.select("id", "label", "width", "vector", "missed", bounded.cast("int").alias("more")), "vector_left")
        turns += plan.agg(F.coalesce(F.max("passes"), F.lit(0))).first()[0]
        plan = saved(left.groupBy("label", "width").agg(F.count("*").alias("rows"), F.max("more").alias("passes")).where("rows > 1"), "vector_plan")

    full = left.join(broadcast_if_bounded(plan), ["label", "width"]).withColumn("blocks", F.ceil(F.col("rows") / FULL_BLOCK)).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    full = full.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("blocks = 1 or block != with")
    full = full.select("label", "width", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "id", "vector")
    links = links[0].union(links[1]).union(full.groupBy("label", "width", "low", "high").applyInArrow(all_links(similarity), "a long, b long"))
    groups = saved(connected_components(links), "vector_groups")
    groups = groups.union(groups.select("component", "component").distinct())

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = groups.join(sizes, "component").join(distinct.select("id", "copies", "vector"), F.col("node") == F.col("id"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = placed.select("component", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "id", "copies", "vector")
    cells = cells.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
    others = cells.mapInArrow(link_counts(similarity), "id long, others long").groupBy("id").agg(F.sum("others").alias("others"))

    found = (
        distinct.select("key", "check", "id", "copies").join(others, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
        .select("key", "check", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = members.join(found, ["key", "check"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~(F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))).select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
