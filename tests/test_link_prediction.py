"""Link prediction: the candidate set and the held-out quality."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from knit.plans import link_prediction as L
from knit.plans.accounts import bot_classifier
from knit.plans.graph_reports import timed_edges
from knit.sources.tables import read_table
from tests.helpers import assert_matches_sql

NEW_TIES_SQL = """
WITH te AS (
  SELECT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v, min(followed_at) AS formed
  FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND followed_at IS NOT NULL AND follower_id <> followee_id
  GROUP BY 1, 2
),
past AS (SELECT u, v FROM te WHERE formed < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
ids AS (SELECT u AS x FROM past UNION SELECT v FROM past)
SELECT u, v FROM te
WHERE formed >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND u IN (SELECT x FROM ids) AND v IN (SELECT x FROM ids)
"""


def test_positives_are_the_new_ties_and_negatives_are_untied(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    edges = timed_edges(read_table(spark, data_dir, "follows"))
    pairs = L.candidate_pairs(edges, L.DEFAULT_CUTOFF)
    assert_matches_sql(pairs.where("label = 1").select("u", "v"), data_dir, NEW_TIES_SQL, ["u", "v"])
    negatives = pairs.where("label = 0").select("u", "v")
    assert negatives.join(edges.select("u", "v"), ["u", "v"], "left_semi").count() == 0
    n_pos, n_neg = pairs.where("label = 1").count(), negatives.count()
    assert 0.5 * n_pos <= n_neg <= 1.5 * n_pos


def test_model_beats_chance_on_held_out_pairs(spark, data_root):
    scored, auc = L.link_prediction_of(read_table(spark, os.path.join(data_root, "sf0.01"), "follows"))
    assert auc is not None and auc > 0.55
    assert scored.where("score < 0 OR score > 1").count() == 0


def test_scores_are_read_from_features_written_once(spark, data_root):
    scored, _ = L.link_prediction_of(read_table(spark, os.path.join(data_root, "sf0.001"), "follows"))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_features_of_pairs_with_shared_neighbors(spark):
    past = spark.createDataFrame([(1, 3), (2, 3), (1, 4), (2, 4), (4, 5)], "u long, v long")
    pairs = spark.createDataFrame([(1, 2), (3, 5), (1, 9)], "u long, v long")
    got = {(r.u, r.v): (r.common, r.jaccard, r.adamic_adar) for r in L.pair_features(pairs, past).collect()}
    both = 1 / math.log(2) + 1 / math.log(3)
    assert got == {(1, 2): (2, 1.0, pytest.approx(both)), (3, 5): (0, 0.0, 0.0), (1, 9): (0, 0.0, 0.0)}


def test_models_work_in_a_session_that_has_observed_a_query(spark, data_root):
    counts = Observation()
    spark.range(3).observe(counts, F.count(F.lit(1)).alias("rows")).collect()
    assert counts.get["rows"] == 3
    data_dir = os.path.join(data_root, "sf0.001")
    assert L.link_prediction(spark, data_dir).count() > 0
    assert bot_classifier(spark, data_dir).count() > 0
