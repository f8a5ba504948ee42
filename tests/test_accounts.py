"""Account features against SQL, and the bot detector's held-out quality."""

from __future__ import annotations

import os

from knit.plans import accounts as A
from knit.session import scratch_path
from knit.sources.tables import read_table
from tests.helpers import assert_matches_sql


def test_features_equal_sql(spark, data_root):
    for scale in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, scale)
        assert_matches_sql(A.account_graph_features(spark, data_dir), data_dir, A.ACCOUNT_GRAPH_FEATURES_SQL, ["account_id"])


def test_detector_ranks_held_out_bots_first(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    follows = read_table(spark, data_dir, "follows")
    accounts = read_table(spark, data_dir, "accounts")
    inputs = A.model_inputs(A.graph_features(follows, accounts), accounts)
    fitted = A.train_bot_model(inputs, read_table(spark, data_dir, "account_labels"), scratch_path(spark, "bot-model"))
    assert fitted.heldout_bots >= 20 and fitted.heldout_humans >= 20
    assert fitted.heldout_auc >= 0.75
    scores = A.score_accounts(A.load_bot_model(fitted.path), inputs)
    assert scores.count() == accounts.count()
    assert scores.where("score < 0 or score > 1 or score is null").count() == 0


def test_scores_are_read_from_inputs_written_once(spark, data_root):
    scores = A.bot_classifier(spark, os.path.join(data_root, "sf0.001"))
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
