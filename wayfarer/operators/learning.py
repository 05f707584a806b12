"""Learned models over arrivals, built with Spark ML pipelines.

Features are assembled from fact columns with Spark ML's feature stages
(indexing, vector assembly), and models train on the executors; scoring is a
distributed ``transform``. Held-out rows are chosen by record id, so the split
is stable across runs.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.saved import saved

CATEGORICAL = ["i94cit", "i94res", "i94port", "gender", "i94mode"]
HOLDOUT_MOD = 5
# Inputs with fewer levels count as having so many. For those with up to 9, a forest that tells several
# classes apart would weigh each row against every way to part the levels; for others it puts them in order.
LEAST_LEVELS = 16
# Training rows that a task holds in memory, at most about so many.
TASK_ROWS = 1_000_000


def trip_features(fact_all: DataFrame) -> DataFrame:
    """Fact rows with model inputs: categorical codes as text, age and stay as numbers (-1 when missing)."""
    stay = F.col("depdate").cast("bigint") - F.col("arrdate").cast("bigint")
    return fact_all.select(
        "cicid",
        "i94visa",
        *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(f"{c}_cat") for c in CATEGORICAL],
        F.coalesce(F.col("i94bir").cast("double"), F.lit(-1.0)).alias("age"),
        F.coalesce(stay.cast("double"), F.lit(-1.0)).alias("stay"),
        F.col("visatype"),
    )


def encoder(rows: DataFrame, categorical: list[str], numeric: list[str]) -> tuple[PipelineModel, int]:
    """The stages that turn ``rows`` into feature vectors, and the bins that a tree needs to tell all levels apart."""
    indexer = StringIndexer(inputCols=[f"{c}_cat" for c in categorical], outputCols=[f"{c}_idx" for c in categorical], handleInvalid="keep").fit(rows)
    assembler = VectorAssembler(inputCols=[f"{c}_idx" for c in categorical] + numeric, outputCol="features")
    most = max(len(levels) for levels in indexer.labelsArray)
    return PipelineModel(stages=[indexer, assembler]), max(32, most + 1)  # one more for unseen levels


def training_rows(rows: DataFrame, features: PipelineModel, label: str) -> DataFrame:
    """``features`` and ``label`` of ``rows``, written once.

    A forest reads its rows many times, so each task's share has to fit into
    memory: rows whose files make too few tasks are dealt over more.
    """
    vectors = features.transform(rows)
    attributes = vectors.schema["features"].metadata["ml_attr"]
    nominal = [{"idx": a["idx"], "name": a["name"], "num_vals": max(len(a["vals"]), LEAST_LEVELS)} for a in attributes["attrs"]["nominal"]]
    levels = {"ml_attr": attributes | {"attrs": attributes["attrs"] | {"nominal": nominal}}}
    written = saved(vectors.select(F.col("features").alias("features", metadata=levels), label), "training_rows")
    tasks = math.ceil(written.count() / TASK_ROWS)
    if tasks <= written.rdd.getNumPartitions():
        return written
    return written.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, tasks))


def is_holdout(cicid):
    return cicid % HOLDOUT_MOD == 0


def predict_visa_category(fact_all: DataFrame, seed: int = 7) -> DataFrame:
    """Train on records whose id is not a multiple of 5, predict the visa category of the rest.

    Inputs are origin, residence, age, gender, port, mode and stay, never the
    visa class. The model learns from rows whose category is 1, 2 or 3 and
    scores every held-out row with a category. Returns ``cicid, i94visa``
    (actual) and ``predicted`` (1, 2 or 3).
    """
    rows = trip_features(fact_all)
    train = rows.where(~is_holdout(F.col("cicid")) & F.col("i94visa").isin(1, 2, 3)).withColumn(
        "label", (F.col("i94visa") - 1).cast("double")
    )
    test = rows.where(is_holdout(F.col("cicid")) & F.col("i94visa").isNotNull())
    features, bins = encoder(train, CATEGORICAL, ["age", "stay"])
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=20, maxDepth=8, maxBins=bins, seed=seed, subsamplingRate=0.8,
        cacheNodeIds=True,
    )
    scored = forest.fit(training_rows(train, features, "label")).transform(features.transform(test))
    return scored.select("cicid", F.col("i94visa").cast("int"), (F.col("prediction") + 1).cast("int").alias("predicted"))


def predict_stay_length(fact_all: DataFrame, seed: int = 7) -> DataFrame:
    """Learn stay length in days from traveller and trip attributes; score held-out records.

    Rows with a stay of at least 0 days are used; records whose id is a
    multiple of 5 are held out. Returns ``cicid, visatype, stay`` (actual) and
    ``predicted_stay``.
    """
    rows = trip_features(fact_all).where(F.col("stay") >= 0)
    rows = rows.withColumn("visatype_cat", F.coalesce("visatype", F.lit("none")))
    train = rows.where(~is_holdout(F.col("cicid")))
    test = rows.where(is_holdout(F.col("cicid")))
    features, bins = encoder(train, [*CATEGORICAL, "visatype"], ["age"])
    forest = RandomForestRegressor(featuresCol="features", labelCol="stay", numTrees=20, maxDepth=8, maxBins=bins, seed=seed, cacheNodeIds=True)
    scored = forest.fit(training_rows(train, features, "stay")).transform(features.transform(test))
    return scored.select("cicid", "visatype", F.col("stay").cast("bigint").alias("stay"), F.col("prediction").alias("predicted_stay"))


def cluster_origins_by_visa_mix(crosstab: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Group citizenship countries by the mix of their visa categories with k-means.

    Each country is a point of business, pleasure and student shares; Lloyd
    iterations refine the cluster centres until they settle. Returns the
    country, its arrivals, its shares, its ``cluster`` and the distance to
    its cluster centre.
    """
    total = F.col("business") + F.col("pleasure") + F.col("student")
    shares = crosstab.where(total > 0).select(
        "i94cit", "country_name", total.alias("arrivals"),
        *[(F.col(c) / total).alias(f"{c}_share") for c in ("business", "pleasure", "student")],
    )
    assembled = VectorAssembler(inputCols=["business_share", "pleasure_share", "student_share"], outputCol="features").transform(shares)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(assembled)
    centres = model.clusterCenters()
    out = model.transform(assembled)
    centre = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])[F.col("cluster")]
    vec = vector_to_array("features")
    dist = F.sqrt(F.aggregate(F.transform(F.arrays_zip(vec.alias("a"), centre.alias("b")), lambda p: (p["a"] - p["b"]) ** 2), F.lit(0.0), lambda acc, x: acc + x))
    return out.select(
        "i94cit", "country_name", "arrivals", "business_share", "pleasure_share", "student_share",
        F.col("cluster").cast("int"), dist.alias("distance"),
    )
