"""The three supported classifiers and their standard hyperparameters."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.errors import LoanloomError
from loanloom.models.encoding import FEATURES_COL
from loanloom.models.forests import with_treewise_probability
from loanloom.operators.reshape import prevent_inlining
from loanloom.operators.splits import SEED
from loanloom.schemas import LABEL_COL

# One double for each of the two classes.
_BYTES_PER_BIN = 16
# Every task deserializes its own copy of the model, and a deep forest grows with the training set.
_MOST_NODES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters."""

    num_trees: int
    max_depth: int

    def estimator(self) -> RandomForestClassifier:
        # Caching node IDs avoids sending deep trees to every task on each pass.
        is_deep = self.max_depth > 10
        return RandomForestClassifier(
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            cacheNodeIds=is_deep,
            seed=SEED,
        )

    def grows_level_by_level(self, n_slots: int) -> bool:
        """Return whether the histograms for a full tree level always fit in the memory budget of one pass."""
        estimator = self.estimator()
        slots_per_node = (
            n_slots if self.num_trees == 1 else math.ceil(math.sqrt(n_slots))
        )
        n_bins = (
            self.num_trees
            * 2 ** (self.max_depth - 1)
            * slots_per_node
            * estimator.getMaxBins()
        )
        return n_bins * _BYTES_PER_BIN <= estimator.getMaxMemoryInMB() * 2**20


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with an intercept and L2 regularization on standardized features."""

    max_iter: int
    penalty: float
    tolerance: float = 1e-6

    def estimator(self) -> LogisticRegression:
        return LogisticRegression(
            maxIter=self.max_iter, regParam=self.penalty, tol=self.tolerance
        )


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted trees with logistic loss; ``max_iter`` is the number of trees."""

    max_depth: int
    max_iter: int
    step_size: float = 0.1

    def estimator(self) -> GBTClassifier:
        return GBTClassifier(
            maxDepth=self.max_depth,
            maxIter=self.max_iter,
            stepSize=self.step_size,
            seed=SEED,
        )


ModelParams = Forest | Logistic | Boosted
Model = (
    RandomForestClassificationModel | LogisticRegressionModel | GBTClassificationModel
)

# Hyperparameters for the daily job, the untuned baselines and the previously tuned models.
DAILY_MODELS: Mapping[str, ModelParams] = {
    "rf": Forest(num_trees=20, max_depth=15),
    "lr": Logistic(max_iter=5, penalty=0.03),
    "gbt": Boosted(max_depth=5, max_iter=10),
}
BASELINE_MODELS: Mapping[str, ModelParams] = {
    **DAILY_MODELS,
    "rf": Forest(num_trees=100, max_depth=5),
}
TUNED_MODELS: Mapping[str, ModelParams] = {
    "rf": Forest(num_trees=10, max_depth=25),
    "lr": Logistic(max_iter=20, penalty=0.0255),
    "gbt": Boosted(max_depth=5, max_iter=10),
}


def get_daily_models(*names: str) -> dict[str, ModelParams]:
    """Return the daily job's hyperparameters for the named models."""
    return {name: DAILY_MODELS[name] for name in names}


def get_param_type(kind: type[ModelParams], param_name: str) -> type:
    """Return the type (``int`` or ``float``) of a model's hyperparameter."""
    param_types = {field.name: field.type for field in fields(kind)}
    if param_name not in param_types:
        raise LoanloomError(
            f"{kind.__name__} has no setting {param_name!r}; expected one of {sorted(param_types)}"
        )
    return param_types[param_name]


def fit(settings: ModelParams, rows: DataFrame, default_class: int = 1) -> Model:
    """Fit a model on ``features`` and ``label``, mapping label 1 to class index ``default_class``."""
    # Declaring two classes skips the pass that counts them, and still works if only one is present.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    indexed_label = (
        (F.col(LABEL_COL) == default_class)
        .cast("double")
        .alias(LABEL_COL, metadata=label_metadata)
    )
    return settings.estimator().fit(rows.select(FEATURES_COL, indexed_label))


def with_probability(
    rows: DataFrame, model: Model, name: str, default_class: int = 1
) -> DataFrame:
    """Add the model's probability of default as the column ``name``.

    Falls back to 0.5 when extreme inputs overflow in both directions and produce NaN.
    """
    is_large_forest = (
        isinstance(model, RandomForestClassificationModel)
        and model.totalNumNodes > _MOST_NODES_PER_TASK
    )
    if is_large_forest and not rows.isStreaming:
        return with_treewise_probability(rows, model, name, default_class)
    output_params = {
        model.probabilityCol: name,
        model.rawPredictionCol: "",
        model.predictionCol: "",
    }
    probability = F.nanvl(vector_to_array(F.col(name))[default_class], F.lit(0.5))
    return model.transform(rows, output_params).withColumn(name, probability)


def with_staged_margins(
    rows: DataFrame, model: GBTClassificationModel, name: str
) -> DataFrame:
    """Add an array whose k-th entry is the margin of the first k trees; higher values favor class 1."""
    tree_cols = [f"_tree_{i}" for i in range(model.getNumTrees)]
    for tree, tree_col in zip(model.trees, tree_cols):
        rows = tree.setPredictionCol(tree_col).transform(rows)
    terms_sql = ", ".join(
        f"{weight!r}D * {tree_col}"
        for weight, tree_col in zip(model.treeWeights, tree_cols)
    )
    running_sums = f"transform({name}, (step, at) -> aggregate(slice({name}, 1, at + 1), 0D, (sum, x) -> sum + x))"
    weighted_df = rows.withColumn(
        name, prevent_inlining(F.expr(f"array({terms_sql})"))
    ).drop(*tree_cols)
    return weighted_df.withColumn(name, F.expr(running_sums))


def slot_weights(model: Model) -> list[float]:
    """Return each slot's coefficient (linear models) or impurity-based feature importance (tree models)."""
    weights = (
        model.coefficients
        if isinstance(model, LogisticRegressionModel)
        else model.featureImportances
    )
    return weights.toArray().tolist()


def get_fitted_params(model: Model) -> dict[str, float]:
    """Return a fitted model's hyperparameters along with its intercept or node count."""
    if isinstance(model, LogisticRegressionModel):
        return {
            "max_iter": model.getMaxIter(),
            "penalty": model.getRegParam(),
            "intercept": model.intercept,
        }
    return {
        "num_trees": model.getNumTrees,
        "max_depth": model.getMaxDepth(),
        "num_nodes": model.totalNumNodes,
    }
