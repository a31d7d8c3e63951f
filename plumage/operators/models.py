"""The four classifiers, their fixed parameters and their predictions.

All models are ``pyspark.ml`` estimators: fitting aggregates split statistics
or gradients across tasks, and prediction is a JVM-side transform, so no
Python worker sits in the plan.  Each model writes its own prediction,
probability and raw-prediction columns, so the four transforms can be chained
on one DataFrame.

Only the decision tree sees the categorical declarations; the other models
read the same vector without them.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.operators.prepare import nominal_metadata
from plumage.spec import FeatureSpec

PLAIN = "features_vec"
NOMINAL = "features_nominal"

MODEL_NAMES = ("decision_tree", "random_forest", "gradient_boosting", "logistic_regression")

MODEL_CLASSES = {
    "decision_tree": DecisionTreeClassificationModel,
    "random_forest": RandomForestClassificationModel,
    "gradient_boosting": GBTClassificationModel,
    "logistic_regression": GeneralizedLinearRegressionModel,
}


def with_vectors(examples: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Adds the plain feature vector and the same vector with category metadata."""
    vec = array_to_vector(F.col("features"))
    return examples.withColumn(PLAIN, vec).withColumn(
        NOMINAL, F.col(PLAIN).alias(NOMINAL, metadata=nominal_metadata(spec))
    )


def prediction_col(name: str) -> str:
    return f"pred_{name}"


def _outputs(est, name: str):
    est.setPredictionCol(prediction_col(name))
    est.setRawPredictionCol(f"raw_{name}")
    est.setProbabilityCol(f"prob_{name}")
    return est


# A training setting, not a model parameter: a forest grows ten trees at once, so
# each row's nodes are cached (and checkpointed every 10 iterations) instead of
# looked up in every tree at every level.  For one tree at a time, as in the
# decision tree and in boosting, looking the node up is cheaper.
FOREST_SETTINGS = {"cacheNodeIds": True, "checkpointInterval": 10}


def decision_tree() -> DecisionTreeClassifier:
    """Binary Gini tree, depth 9, 4000 bins, categories from the vector metadata."""
    est = DecisionTreeClassifier(
        featuresCol=NOMINAL, labelCol="label", impurity="gini", maxDepth=9, maxBins=4000, seed=4000,
        maxMemoryInMB=1024,
    )
    return _outputs(est, "decision_tree")


def random_forest() -> RandomForestClassifier:
    """Ten Gini trees of depth 10, 32 bins, square-root feature subsets, bootstrap, seed 4000."""
    est = RandomForestClassifier(
        featuresCol=PLAIN,
        labelCol="label",
        numTrees=10,
        impurity="gini",
        maxDepth=10,
        maxBins=32,
        featureSubsetStrategy="auto",
        bootstrap=True,
        subsamplingRate=1.0,
        seed=4000,
        **FOREST_SETTINGS,
    )
    return _outputs(est, "random_forest")


def gradient_boosting() -> GBTClassifier:
    """Five log-loss rounds of depth-9 regression trees, step 0.1, 32 bins, no subsampling."""
    est = GBTClassifier(
        featuresCol=PLAIN,
        labelCol="label",
        lossType="logistic",
        maxIter=5,
        maxDepth=9,
        stepSize=0.1,
        maxBins=32,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        seed=4000,
    )
    return _outputs(est, "gradient_boosting")


def logistic_regression() -> GeneralizedLinearRegression:
    """Binary logistic regression, no intercept, no penalty, solved exactly.

    The binomial family with the logit link is logistic regression; iteratively
    reweighted least squares reaches the unpenalised minimum in a handful of
    passes over the data (each one aggregate of a 16 x 16 system), where a
    quasi-Newton solver needs about a hundred.  The class is 1 when the linear
    predictor ``w . x`` is above 0, i.e. the probability is above one half.
    """
    return GeneralizedLinearRegression(
        featuresCol=PLAIN,
        labelCol="label",
        family="binomial",
        link="logit",
        fitIntercept=False,
        regParam=0.0,
        solver="irls",
        maxIter=100,
        tol=1e-12,
        predictionCol="prob_logistic_regression",
        linkPredictionCol="margin_logistic_regression",
    )


ESTIMATORS = {
    "decision_tree": decision_tree,
    "random_forest": random_forest,
    "gradient_boosting": gradient_boosting,
    "logistic_regression": logistic_regression,
}


def check_tree_sample(rows: int, spec: FeatureSpec = FeatureSpec()) -> None:
    """The tree needs at least as many rows as the largest category arity.

    Spark caps the number of bins at the number of training rows and then
    rejects a categorical feature with more codes than bins.
    """
    need = max(spec.arities.values()) if spec.arities else 0
    if rows < need:
        raise ValueError(
            f"the decision tree needs at least {need} training rows for its categories, got {rows}"
        )


def check_tree_categories(sample: DataFrame, spec: FeatureSpec = FeatureSpec()) -> int:
    """Row count of the tree's sample; raises when a category code is outside its arity.

    One aggregate over the cached sample gives both the count the tree needs
    and, per categorical feature, the rows whose code is not an integer in
    ``0 .. arity-1`` -- values the tree fit would reject with a less clear error.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, arity in spec.arities.items():
        v = F.col("features")[spec.slot(name)]
        aggs.append(F.count_if((v != F.floor(v)) | (v < 0) | (v > arity - 1)).alias(name))
    row = sample.agg(*aggs).first()
    bad = {n: row[n] for n in spec.arities if row[n]}
    if bad:
        raise ValueError(f"category codes outside their arity in the tree's training rows: {bad}")
    return row["rows"]


def fit(name: str, training: DataFrame):
    return ESTIMATORS[name]().fit(training)


def apply(name: str, model, df: DataFrame) -> DataFrame:
    """Transform ``df`` with one fitted model, adding its 0/1 ``pred_<name>`` column."""
    out = model.transform(df)
    if name == "logistic_regression":
        margin = F.col(model.getLinkPredictionCol())
        out = out.withColumn(prediction_col(name), F.when(margin > 0, 1.0).otherwise(0.0))
    return out


def forest_hard_vote(forest: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    """Adds ``votes``: how many trees of the forest predict class 1.

    Each tree is applied as its own JVM transform; their 0/1 predictions are
    summed with column arithmetic.
    """
    cols = []
    out = df
    for i, tree in enumerate(forest.trees):
        c = f"_tree_{i}"
        tree = tree.copy()
        tree.setFeaturesCol(forest.getFeaturesCol())
        tree.setPredictionCol(c)
        tree.setRawPredictionCol("")
        tree.setProbabilityCol("")
        out = tree.transform(out)
        cols.append(c)
    votes = sum((F.col(c) for c in cols[1:]), F.col(cols[0])).cast("int")
    return out.withColumn("votes", votes).drop(*cols)


def logistic_coefficients(model: GeneralizedLinearRegressionModel, spec: FeatureSpec = FeatureSpec()):
    """(slot, feature, coefficient) rows of a fitted regression."""
    coef = model.coefficients.toArray().tolist()
    return [(i, n, float(c)) for i, (n, c) in enumerate(zip(spec.names, coef))]
