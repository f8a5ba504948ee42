"""Link prediction: which accounts will tie next, learned from the graph's past.

The follow graph before a cutoff time is the past; ties that first form after
it are what happened next.  Candidate pairs are those new ties (positives)
and about as many pairs of past accounts that were not tied (negatives),
chosen by hashing, so the candidate set grows with the number of new ties and
never with the square of any neighborhood.  Each pair gets features of the
past graph:

- common neighbors, Jaccard similarity and Adamic–Adar weight, computed by
  scanning the neighbors of the pair's lower-degree end and checking each
  against the other end's ties with an equi-join;
- the log of the product of the two degrees (preferential attachment).

A logistic regression (Spark ML) is trained on a hash-chosen 80 % of the
pairs and scored on all of them; the held-out 20 % measure it.  Ties and
features are written once, as fitting and scoring read them many times.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knit.functions.columns import utc_timestamp
from knit.operators import graph as G
from knit.plans.graph_reports import timed_edges
from knit.session import scratch_path, stored
from knit.sources.tables import read_table

log = logging.getLogger(__name__)

# Ties formed before this time make up the past graph.
DEFAULT_CUTOFF = "2025-01-01 00:00:00"
PAIR_FEATURES = ["common", "jaccard", "adamic_adar", "log_degree_product"]


def candidate_pairs(edges: DataFrame, cutoff: str, seed: int = 5) -> DataFrame:
    """``u, v, label``: ties first formed at or after ``cutoff`` between two
    accounts of the past graph (label 1), and hash-sampled untied pairs of past
    accounts (label 0), about one per positive.

    ``edges`` are timed ties ``u < v, formed``.
    """
    cut = utc_timestamp(cutoff)
    past = edges.where(F.col("formed") < cut).select("u", "v")
    ends = G.edge_endpoints(past).select(F.col("src").alias("vertex")).distinct()
    fresh = edges.where(F.col("formed") >= cut).select("u", "v")
    positives = fresh.join(ends.withColumnRenamed("vertex", "u"), "u", "left_semi").join(
        ends.withColumnRenamed("vertex", "v"), "v", "left_semi"
    )
    # Negatives: each positive's lower end is paired with the past accounts
    # whose hash bucket matches a bucket drawn from the pair; buckets hold about
    # one account each, so there is about one negative per positive.
    buckets = max(ends.count(), 1)

    def bucket(*cols):
        return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(buckets))

    draws = positives.select("u", bucket(F.col("u"), F.col("v")).alias("b"))
    pool = ends.select(F.col("vertex").alias("w"), bucket(F.col("vertex")).alias("b"))
    negatives = (
        draws.join(pool, "b")
        .where(F.col("w") != F.col("u"))
        .select(F.least("u", "w").alias("u"), F.greatest("u", "w").alias("v"))
        .distinct()
        .join(past, ["u", "v"], "left_anti")
        .join(positives, ["u", "v"], "left_anti")
    )
    return positives.withColumn("label", F.lit(1.0)).unionByName(negatives.withColumn("label", F.lit(0.0)))


def pair_features(pairs: DataFrame, past: DataFrame) -> DataFrame:
    """Past-graph features for each pair ``u, v``: :data:`PAIR_FEATURES` added."""
    deg = G.simple_degrees(past)
    adj = G.edge_endpoints(past).select(F.col("src").alias("x"), F.col("dst").alias("w"))
    weight = 1.0 / F.log(F.greatest(F.col("degree"), F.lit(2)).cast("double"))
    weighted = adj.join(deg.select(F.col("vertex").alias("w"), weight.alias("weight")), "w")
    du = deg.select(F.col("vertex").alias("u"), F.col("degree").alias("ku"))
    dv = deg.select(F.col("vertex").alias("v"), F.col("degree").alias("kv"))
    ranked = pairs.join(du, "u", "left").join(dv, "v", "left").fillna(0, ["ku", "kv"])
    u_low = F.struct(F.col("ku"), F.col("u")) < F.struct(F.col("kv"), F.col("v"))
    ranked = ranked.withColumns({"x": F.when(u_low, F.col("u")).otherwise(F.col("v")), "y": F.when(u_low, F.col("v")).otherwise(F.col("u"))})
    # One row per neighbor of a pair's lower end moves to the other end: it holds three ids and no more.
    shared = (
        ranked.select("x", "y")
        .join(adj, "x")
        .join(weighted.withColumnRenamed("x", "y"), ["y", "w"])
        .groupBy("x", "y")
        .agg(F.count(F.lit(1)).alias("common"), F.sum("weight").alias("adamic_adar"))
    )
    common = F.coalesce("common", F.lit(0)).cast("double")
    union_size = F.col("ku") + F.col("kv") - common
    return ranked.join(shared, ["x", "y"], "left").select(
        *pairs.columns,
        common.alias("common"),
        F.when(union_size > 0, common / union_size).otherwise(F.lit(0.0)).alias("jaccard"),
        F.coalesce("adamic_adar", F.lit(0.0)).alias("adamic_adar"),
        F.log1p(F.col("ku").cast("double") * F.col("kv").cast("double")).alias("log_degree_product"),
    )


def link_prediction_of(follows: DataFrame, cutoff: str = DEFAULT_CUTOFF, seed: int = 5):
    """``(scored, heldout_auc)``: every candidate pair ``u, v, label, split,
    score`` and the ROC AUC on the held-out pairs (None without both labels)."""
    edges = stored(timed_edges(follows), "timed-ties")
    past = edges.where(F.col("formed") < utc_timestamp(cutoff)).select("u", "v")
    pairs = stored(candidate_pairs(edges, cutoff, seed), "candidate-pairs")
    split = F.when(F.pmod(F.xxhash64(F.lit(seed + 1), "u", "v"), F.lit(5)) == 0, "test").otherwise("train")
    data = stored(pair_features(pairs, past).withColumn("split", split), "pair-features")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PAIR_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    # A fitted model holds on to its session, which can't always be sent to tasks; a loaded one does not.
    path = scratch_path(follows.sparkSession, "link-model")
    pipeline.fit(data.where(F.col("split") == "train")).write().save(path)
    model = PipelineModel.load(path)
    score = vector_to_array("probability")[1].alias("score")
    scored = stored(model.transform(data).select("u", "v", F.col("label").cast("int").alias("label"), "split", score, "rawPrediction"), "scored-pairs")
    held = scored.where(F.col("split") == "test")
    labels = {r["label"] for r in held.select("label").distinct().collect()}
    auc = None
    if labels == {0, 1}:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held)
    return scored.drop("rawPrediction"), auc


def link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pairs scored by how likely they are to tie next:
    ``u, v, label, split, score``.  Logs the quality on held-out pairs."""
    scored, auc = link_prediction_of(read_table(spark, data_dir, "follows"))
    log.info("area under the ROC curve on held-out pairs: %s", auc)
    return scored
