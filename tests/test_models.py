"""Model parameters, metadata, quality floors and persistence on the sf0.01 tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumage.operators import evaluate as V
from plumage.operators import models as M
from plumage.operators import sampling as S
from plumage.plans import training as T
from plumage.spec import FeatureSpec


@pytest.fixture(scope="module")
def trained(spark, tables):
    return T.train(spark, tables)


def test_parameters_follow_the_trainer(spark):
    dt, rf, gbt, lr = M.decision_tree(), M.random_forest(), M.gradient_boosting(), M.logistic_regression()
    assert (dt.getImpurity(), dt.getMaxDepth(), dt.getMaxBins()) == ("gini", 9, 4000)
    assert (rf.getNumTrees(), rf.getMaxDepth(), rf.getMaxBins(), rf.getSeed()) == (10, 10, 32, 4000)
    assert rf.getFeatureSubsetStrategy() == "auto"
    assert (gbt.getMaxIter(), gbt.getMaxDepth(), gbt.getStepSize(), gbt.getLossType()) == (5, 9, 0.1, "logistic")
    assert (lr.getFitIntercept(), lr.getRegParam(), lr.getFamily(), lr.getLink()) == (False, 0.0, "binomial", "logit")


def test_nodes_are_cached_only_for_many_trees_at_once(spark):
    assert [est.getCacheNodeIds() for est in (M.decision_tree(), M.random_forest(), M.gradient_boosting())] == [False, True, False]


def test_only_the_tree_sees_categories(spark, trained):
    df = T.validation_rows(trained.table, trained.spec)
    nominal = df.schema[M.NOMINAL].metadata["ml_attr"]["attrs"]["nominal"]
    assert len(nominal) == 4
    assert "ml_attr" not in df.schema[M.PLAIN].metadata
    assert M.decision_tree().getFeaturesCol() == M.NOMINAL
    for est in (M.random_forest(), M.gradient_boosting(), M.logistic_regression()):
        assert est.getFeaturesCol() == M.PLAIN


def test_every_model_beats_the_majority_class(spark, trained):
    val = trained.validation()
    majority = val.agg(F.avg("label")).first()[0]
    floor = max(majority, 1 - majority)
    for name in M.MODEL_NAMES + ("prediction",):
        col = name if name == "prediction" else M.prediction_col(name)
        acc = V.accuracy(val, prediction=col).first()["accuracy"]
        assert acc > floor, (name, acc, floor)


def test_regression_matches_newton_minimum(spark, trained):
    sample = S.training_sample(trained.table, "logistic_regression").select("label", "features").toPandas()
    X = np.array(sample.features.tolist())
    y = np.where(sample.label.values == 1.0, 1.0, -1.0)
    w = np.zeros(X.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(y * (X @ w)))
        g = -(X * (y * p)[:, None]).mean(0)
        H = (X * (p * (1 - p))[:, None]).T @ X / len(y)
        w = w - np.linalg.solve(H, g)
    got = trained.ensemble.models["logistic_regression"].coefficients.toArray()
    assert np.allclose(got, w, rtol=1e-6, atol=1e-9)
    val = T.validation_rows(trained.table, trained.spec).select("features").toPandas()
    Xv = np.array(val.features.tolist())
    preds = M.apply(
        "logistic_regression", trained.ensemble.models["logistic_regression"],
        T.validation_rows(trained.table, trained.spec),
    ).select(M.prediction_col("logistic_regression")).toPandas().iloc[:, 0].values
    assert np.array_equal(preds, (Xv @ got > 0).astype(float))


def test_save_then_load_keeps_predictions(spark, trained):
    from plumage.operators.ensemble import Ensemble

    loaded = Ensemble.load(trained.models_folder)
    val = T.validation_rows(trained.table, trained.spec)
    a = trained.ensemble.transform(val).select("line_id", "prediction")
    b = loaded.transform(val).select("line_id", F.col("prediction").alias("p2"))
    assert a.join(b, "line_id").where("prediction <> p2").count() == 0


def test_forest_hard_vote_counts_trees(spark, trained):
    val = T.validation_rows(trained.table, trained.spec)
    voted = M.forest_hard_vote(trained.ensemble.models["random_forest"], val)
    stats = voted.agg(F.min("votes"), F.max("votes")).first()
    assert 0 <= stats[0] and stats[1] <= 10


def test_tree_needs_enough_rows():
    with pytest.raises(ValueError):
        M.check_tree_sample(100, FeatureSpec())


def test_out_of_range_category_is_reported(spark):
    rows = [(1.0, [0.0] * 2 + [13.0] + [0.0] * 13)]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    with pytest.raises(ValueError, match="month"):
        M.check_tree_categories(df)
