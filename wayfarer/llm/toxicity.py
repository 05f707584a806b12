"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single words. A factorization machine
also learns how pairs of terms act together, so an insult beside the mention of
a group can weigh more than either alone. Terms are hashed, and those tied to
the label are selected, be it alone or only beside another term. The machine is
trained on a bounded sample of the labelled texts; every text is then scored as
a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.saved import saved

# Labelled rows the model learns from, at most: about so many, drawn by hash.
MAX_TRAINING_ROWS = 20_000
# Terms fall into so many hash buckets.
HASHED_TERMS = 1 << 18
# The model keeps the terms whose tie to the label is no chance: the probability that any one of them is.
CHANCE = 0.05
# Where too few labels tell this, it keeps so many of the most telling ones.
FEWEST_TERMS = 16
# Pairs are sought among so many of the most common words of the training texts, and so many of the most telling ones are kept.
PAIRED_WORDS, MOST_PAIRS = 1024, 32
# One in so many documents is held out of training.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def whole_text() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def telling_pairs(words: list[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Those of ``words`` that tell the label only together, from rows of ``words, label`` in one partition.

    Two words belong together if both in one text change the share of toxic
    texts by more than the sum of what each does alone, and by no chance.
    """
    places, n = {word: i for i, word in enumerate(words)}, len(words)

    def found(batches):
        texts, toxic = np.zeros((n + 1, n + 1)), np.zeros((n + 1, n + 1))  # the last place stands for any text
        for batch in batches:
            held = np.zeros((batch.num_rows, n + 1), np.float32)
            held[:, n] = 1
            for row, own in zip(held, batch.column("words").to_pylist()):
                row[[places[word] for word in own if word in places]] = 1
            texts += held.T @ held
            bad = held[batch.column("label").to_numpy() > 0]
            toxic += bad.T @ bad
        contrast, spread = np.zeros((n, n)), np.zeros((n, n))
        for sign, count in ((1, lambda t: t[:n, :n]), (-1, lambda t: t[:n, n:] - t[:n, :n]), (-1, lambda t: t[n:, :n] - t[:n, :n]), (1, lambda t: t[n, n] - t[:n, n:] - t[n:, :n] + t[:n, :n])):
            share = (count(toxic) + 0.5) / (count(texts) + 1)
            contrast += sign * share
            spread += share * (1 - share) / (count(texts) + 1)
        surprise = np.triu(abs(contrast) / np.sqrt(spread), 1)
        best = np.argsort(-surprise, axis=None, kind="stable")[:MOST_PAIRS]
        best = best[surprise.flat[best] > NormalDist().inv_cdf(1 - CHANCE / max(2, n * (n - 1)))]
        yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in np.unique(np.unravel_index(best, (n, n)))], pa.string())], ["word"])

    return found


def telling_terms(sample: DataFrame) -> list[int]:
    """Buckets of the terms that a chi-squared test ties to the label, from rows of ``terms, label``; the FEWEST_TERMS best where fewer pass.

    Two counts for each term are all that the test needs, so its memory doesn't
    grow with the number of texts.
    """
    texts, toxic = sample.agg(F.count("*"), F.sum("label")).first()
    met = sample.select(F.explode(F.unwrap_udt("terms")["indices"]).alias("term"), "label")
    # Terms of no text fill up the list where texts have too few.
    spare = sample.sparkSession.range(FEWEST_TERMS).select(F.col("id").cast("int").alias("term"), F.lit(None).cast("double").alias("label"))
    counts = met.union(spare).groupBy("term").agg(F.count("label").cast("double").alias("held"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("bad"))
    # The Pearson statistic of a table of two by two; 0 for terms that all texts hold, or none.
    apart = F.pow(F.col("bad") * texts - F.col("held") * toxic, F.lit(2)) * texts
    tie = F.coalesce(F.try_divide(apart, F.col("held") * (texts - F.col("held")) * (toxic * (texts - toxic))), F.lit(0.0))
    tied = saved(counts.select("term", tie.alias("tie")), "toxicity_terms")
    telling = tied.where(F.col("tie") > NormalDist().inv_cdf(CHANCE / HASHED_TERMS / 2) ** 2).select("term").collect()
    if len(telling) < FEWEST_TERMS:
        telling = tied.orderBy(F.desc("tie"), "term").limit(FEWEST_TERMS).collect()
    return [r.term for r in telling]


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> PipelineModel | None:
    """A model of ``labels`` (``doc_id, toxic``), learnt from the text of ``docs`` alone.

    Held-out documents and null labels take no part. Above ``max_rows`` labelled
    rows, a sample by hash of ``doc_id`` is used. Without both labels among the
    training rows there is nothing to learn, and the result is None.
    """
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    rows = usable.count()
    if rows > max_rows:
        usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(max_rows / rows * (1 << 30)))
    # About max_rows rows of two numbers each.
    texts = docs.select("doc_id", whole_text()).join(F.broadcast(usable), "doc_id").select("text", "label")
    terms = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="words", outputCol="terms", numFeatures=HASHED_TERMS, binary=True),
    ]
    hashed = PipelineModel(stages=terms)
    sample = saved(hashed.transform(texts).select("terms", F.array_distinct("words").alias("words"), "label"), "toxicity_sample")
    if sample.select("label").distinct().count() < 2:
        return None
    sample = sample.coalesce(4)
    telling = telling_terms(sample)
    # Copies of a text say nothing more of how its words act together.
    different = sample.select("words", "label").distinct()
    common = different.select(F.explode("words").alias("word")).groupBy("word").count().orderBy(F.desc("count"), "word").limit(PAIRED_WORDS)
    paired = different.coalesce(1).mapInArrow(telling_pairs([r.word for r in common.collect()]), "word string").collect()
    chosen = VectorSlicer(inputCol="terms", outputCol="features", indices=sorted({*telling, *(terms[1].indexOf(r.word) for r in paired)}))
    machine = FMClassifier(factorSize=4, maxIter=100, stepSize=0.1, regParam=1e-3, seed=1).fit(chosen.transform(sample))
    return PipelineModel(stages=[*terms, chosen, machine])


def with_score(texts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``texts`` with the probability of the toxic label as ``score``; 0 without a model."""
    if model is None:
        return texts.withColumn("score", F.lit(0.0))
    return model.transform(texts).withColumn("score", vector_to_array("probability")[1])


def score(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``score`` is the probability of the toxic label and ``predicted`` 1 from
    0.5 on. Null and empty texts are scored as texts without terms; without a
    model every score is 0. Other columns of ``docs`` are ignored.
    """
    scored = with_score(docs.select("doc_id", whole_text()), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that a model of ``labels`` predicts to be toxic.

    Every row is judged by its own text, whatever other rows share its ``doc_id``.
    """
    rows = docs.select(F.struct("*").alias("row"), whole_text())
    return with_score(rows, train(docs, labels)).where(F.col("score") < 0.5).select("row.*")
