"""Per-account graph features and the bot detector built on them.

Features come from the follows and accounts tables only.  The detector is a
Spark ML pipeline (feature assembly, scaling, logistic regression) trained on
the latest reviewed label of each account; the fitted pipeline is saved so
that scoring can be rerun without training.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knit.functions.columns import utc_timestamp
from knit.operators import graph as G
from knit.operators import triangles as T
from knit.plans.follow_tables import latest_labels
from knit.plans.graph_reports import reciprocated_arcs
from knit.session import scratch_path, stored
from knit.sources.tables import follow_arcs, read_table

log = logging.getLogger(__name__)

# Reference time for account age, and the start of the held-out review period.
AGE_REFERENCE = "2027-01-01 00:00:00"
HOLDOUT_FROM = "2026-01-01 00:00:00"


def graph_features(follows: DataFrame, accounts: DataFrame, reference: str = AGE_REFERENCE) -> DataFrame:
    """One row per account: ``account_id, following, followers, mutual,
    reciprocity, triangles, lcc, age_days``.

    ``following`` / ``followers`` count distinct other accounts followed /
    following; ``mutual`` those that are both; ``reciprocity = mutual /
    following`` (null without follows); ``triangles`` and ``lcc`` are those of
    the simple undirected graph (``lcc = 2t / (k (k - 1))``, 0 when ``k < 2``);
    ``age_days`` is whole days from sign-up to ``reference``.
    """
    arcs = follow_arcs(follows)
    r = reciprocated_arcs(arcs)
    sides = F.array(
        F.struct(F.col("src").alias("account_id"), F.lit(1).alias("out"), F.lit(0).alias("inn"), F.col("mutual").cast("int").alias("mut")),
        F.struct(F.col("dst").alias("account_id"), F.lit(0).alias("out"), F.lit(1).alias("inn"), F.lit(0).alias("mut")),
    )
    counts = r.select(F.inline(sides)).groupBy("account_id").agg(
        F.sum("out").cast("long").alias("following"),
        F.sum("inn").cast("long").alias("followers"),
        F.sum("mut").cast("long").alias("mutual"),
    )
    fonl, vertices = G.fonl_parts(arcs, drop_self_loops=True)
    tri = T.vertex_triangle_counts(fonl)
    k = vertices.join(tri, "vertex", "left").select(
        F.col("vertex").alias("account_id"), "degree", F.coalesce("triangles", F.lit(0).cast("long")).alias("triangles")
    )
    d = F.col("degree").cast("double")
    micros_per_day = 86_400_000_000
    age = F.floor(
        (F.unix_micros(utc_timestamp(reference)) - F.unix_micros(F.col("created_at"))) / micros_per_day
    ).cast("long")
    return (
        accounts.select("account_id", "created_at")
        .join(counts, "account_id", "left")
        .join(k, "account_id", "left")
        .select(
            "account_id",
            F.coalesce("following", F.lit(0).cast("long")).alias("following"),
            F.coalesce("followers", F.lit(0).cast("long")).alias("followers"),
            F.coalesce("mutual", F.lit(0).cast("long")).alias("mutual"),
            F.when(F.coalesce("following", F.lit(0)) > 0, F.col("mutual") / F.col("following")).alias("reciprocity"),
            F.coalesce("triangles", F.lit(0).cast("long")).alias("triangles"),
            F.when(F.coalesce("degree", F.lit(0)) < 2, F.lit(0.0))
            .otherwise(2.0 * F.col("triangles") / (d * (d - 1.0)))
            .alias("lcc"),
            age.alias("age_days"),
        )
    )


def account_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account graph features that feed bot detection and ranking."""
    return graph_features(read_table(spark, data_dir, "follows"), read_table(spark, data_dir, "accounts"))


FEATURES = [
    "log_following",
    "log_followers",
    "log_mutual",
    "reciprocity_or_zero",
    "has_follows",
    "lcc",
    "log_triangles",
    "log_age",
    "age_known",
    "verified",
    "active",
    "has_display_name",
    "follow_ratio",
]


def model_inputs(features: DataFrame, accounts: DataFrame) -> DataFrame:
    """Numeric model inputs per account, all non-null: ``account_id`` and :data:`FEATURES`."""
    a = accounts.select(
        "account_id",
        F.col("is_verified").cast("double").alias("verified"),
        (F.lower(F.trim("status")) == "active").cast("double").alias("active"),
        F.col("display_name").isNotNull().cast("double").alias("has_display_name"),
    )
    f = features.join(a, "account_id", "left")
    return f.select(
        "account_id",
        F.log1p("following").alias("log_following"),
        F.log1p("followers").alias("log_followers"),
        F.log1p("mutual").alias("log_mutual"),
        F.coalesce("reciprocity", F.lit(0.0)).alias("reciprocity_or_zero"),
        (F.col("following") > 0).cast("double").alias("has_follows"),
        F.col("lcc").cast("double").alias("lcc"),
        F.log1p("triangles").alias("log_triangles"),
        F.log1p(F.greatest(F.coalesce("age_days", F.lit(0)), F.lit(0))).alias("log_age"),
        F.col("age_days").isNotNull().cast("double").alias("age_known"),
        F.coalesce("verified", F.lit(0.0)).alias("verified"),
        F.coalesce("active", F.lit(0.0)).alias("active"),
        F.coalesce("has_display_name", F.lit(0.0)).alias("has_display_name"),
        (F.log1p("following") - F.log1p("followers")).alias("follow_ratio"),
    )


def training_labels(labels: DataFrame) -> DataFrame:
    """Label per account from its latest review (ties: larger label): ``account_id, label, labeled_at``."""
    return latest_labels(labels).select("account_id", F.col("is_bot").cast("double").alias("label"), "labeled_at")


@dataclass
class BotModel:
    """A fitted detector, where it is saved, and its held-out quality."""

    model: PipelineModel
    path: str
    heldout_auc: float | None
    heldout_bots: int
    heldout_humans: int


def train_bot_model(inputs: DataFrame, labels: DataFrame, model_path: str, holdout_from: str = HOLDOUT_FROM) -> BotModel:
    """Fit the detector on accounts whose latest review is before
    ``holdout_from``, measure ROC AUC on the rest, and save it to
    ``model_path`` (which must not exist yet)."""
    data = inputs.join(training_labels(labels), "account_id")
    cut = utc_timestamp(holdout_from)
    train = data.where(F.col("labeled_at") < cut)
    held = data.where(F.col("labeled_at") >= cut)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    pipeline.fit(train).write().save(model_path)
    # A fitted model holds on to its session, which can't always be sent to tasks; a loaded one does not.
    model = load_bot_model(model_path)
    counts = held.groupBy("label").count().collect()
    by_label = {r["label"]: r["count"] for r in counts}
    auc = None
    if by_label.get(1.0, 0) and by_label.get(0.0, 0):
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
            model.transform(held)
        )
    return BotModel(model, model_path, auc, int(by_label.get(1.0, 0)), int(by_label.get(0.0, 0)))


def score_accounts(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """``account_id, score``: the detector's probability that each account is a bot."""
    return model.transform(inputs).select("account_id", vector_to_array("probability")[1].alias("score"))


def load_bot_model(path: str) -> PipelineModel:
    """A detector saved by :func:`train_bot_model`, for scoring without training."""
    return PipelineModel.load(path)


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the detector on reviewed labels, save it under the checkpoint
    folder, and score every account: ``account_id, score``.  Logs the quality on held-out reviews."""
    follows = read_table(spark, data_dir, "follows")
    accounts = read_table(spark, data_dir, "accounts")
    # Written once: fitting, measuring and scoring would each count all triangles again.
    inputs = stored(model_inputs(graph_features(follows, accounts), accounts), "model-inputs")
    fitted = train_bot_model(inputs, read_table(spark, data_dir, "account_labels"), scratch_path(spark, "bot-model"))
    log.info("area under the ROC curve on held-out reviews: %s", fitted.heldout_auc)
    return score_accounts(load_bot_model(fitted.path), inputs)


ACCOUNT_GRAPH_FEATURES_SQL = """
WITH p AS (
  SELECT DISTINCT follower_id AS s, followee_id AS d FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
),
r AS (SELECT s, d, EXISTS (SELECT 1 FROM p q WHERE q.s = p.d AND q.d = p.s) AS mutual FROM p),
o AS (SELECT s AS v, count(*) AS following, count(*) FILTER (WHERE mutual) AS mutual FROM r GROUP BY s),
i AS (SELECT d AS v, count(*) AS followers FROM r GROUP BY d),
e AS (SELECT DISTINCT least(s, d) AS u, greatest(s, d) AS v FROM p),
adj AS (SELECT u AS x, v AS y FROM e UNION ALL SELECT v, u FROM e),
k AS (SELECT x AS v, count(*) AS k FROM adj GROUP BY x),
tri AS (
  SELECT e1.u AS a, e1.v AS b, e2.v AS c FROM e e1 JOIN e e2 ON e1.u = e2.u AND e1.v < e2.v
  JOIN e e3 ON e3.u = e1.v AND e3.v = e2.v
),
t AS (SELECT v, count(*) AS t FROM (SELECT a AS v FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) GROUP BY v)
SELECT a.account_id,
       coalesce(o.following, 0) AS following, coalesce(i.followers, 0) AS followers, coalesce(o.mutual, 0) AS mutual,
       CASE WHEN coalesce(o.following, 0) > 0 THEN o.mutual / o.following END AS reciprocity,
       CAST(coalesce(t.t, 0) AS BIGINT) AS triangles,
       CASE WHEN coalesce(k.k, 0) < 2 THEN 0.0 ELSE 2.0 * coalesce(t.t, 0) / (CAST(k.k AS DOUBLE) * (k.k - 1)) END AS lcc,
       CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(a.created_at)) / 86400000000.0) AS BIGINT) AS age_days
FROM accounts a
LEFT JOIN o ON o.v = a.account_id LEFT JOIN i ON i.v = a.account_id
LEFT JOIN k ON k.v = a.account_id LEFT JOIN t ON t.v = a.account_id
"""
