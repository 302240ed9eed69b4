"""Random forest inference: staged predictions at multiple depths, and per-tree scoring for large models."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.models.encoding import FEATURES_COL
from loanloom.operators.reshape import union_all
from loanloom.runtime.concurrency import map_concurrently
from loanloom.runtime.scratch import checkpoint_df, create_scratch_dir

_MAX_CONCURRENT_TREES = 12
_MAX_ROWS_PER_TASK = 1_000_000


def _load_node_tables(
    spark: SparkSession, model: RandomForestClassificationModel
) -> list[pd.DataFrame]:
    """Save the model and read back one node table per tree, sorted by ID. A leaf's child IDs point to itself."""
    path = f"{create_scratch_dir(spark, 'forest')}/model"
    model.save(path)
    model_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes_df = model_df.selectExpr(
        "treeID",
        "id",
        "prediction",
        "if(leftChild < 0, id, leftChild) AS left",
        "if(leftChild < 0, id, rightChild) AS right",
        "if(leftChild < 0, 0, split.featureIndex) AS slot",
        "if(leftChild < 0, 0D, split.leftCategoriesOrThreshold[0]) AS threshold",
        *[
            f"coalesce(try_divide(impurityStats[{k}], impurityStats[0] + impurityStats[1]), 0) AS p{k}"
            for k in (0, 1)
        ],
    )
    return [
        tree.sort_values("id")
        for _, tree in nodes_df.toArrow().to_pandas().groupby("treeID")
    ]


def _find_leaves_at_depth(tree: pd.DataFrame, max_depth: int) -> np.ndarray:
    """Map each node to the leaf its rows reach when the tree is truncated at ``max_depth``."""
    left, right, prediction = (
        tree[column].to_numpy() for column in ("left", "right", "prediction")
    )
    leaf_ids = np.arange(len(tree))
    is_leaf = left == leaf_ids
    splits_by_depth, level = [], leaf_ids[:1]
    while len(level := level[~is_leaf[level]]):
        splits_by_depth.append(level)
        level = np.concatenate([left[level], right[level]])
    # Training merges sibling leaves that predict the same class, so prune the truncated tree the same way.
    for depth, nodes in reversed(list(enumerate(splits_by_depth))):
        left_ids, right_ids = left[nodes], right[nodes]
        is_leaf[nodes] = (depth >= max_depth) | (
            is_leaf[left_ids]
            & is_leaf[right_ids]
            & (prediction[left_ids] == prediction[right_ids])
        )
    for nodes in splits_by_depth:
        pruned_ids = nodes[is_leaf[nodes]]
        leaf_ids[left[pruned_ids]] = leaf_ids[right[pruned_ids]] = leaf_ids[pruned_ids]
    return leaf_ids


def with_staged_probabilities(
    df: DataFrame,
    model: RandomForestClassificationModel,
    depths: Sequence[int],
    output_col: str,
) -> DataFrame:
    """Add an array column of class 1 probabilities with the trees truncated at each of ``depths``."""
    n_features = model.numFeatures
    max_depth = model.getMaxDepth()
    n_depths = len(depths)
    trees = [
        (
            *(
                tree[columns].to_numpy()
                for columns in ("slot", "threshold", "left", "right", ["p0", "p1"])
            ),
            np.column_stack(
                [_find_leaves_at_depth(tree, depth) for depth in depths]
            ).astype(np.int32),
        )
        for tree in _load_node_tables(df.sparkSession, model)
    ]

    @F.arrow_udf("array<double>")
    def predict_probabilities(batch: pa.Array) -> pa.Array:
        values = batch.flatten().to_numpy()
        row_offsets = np.arange(len(batch)) * n_features
        votes = np.zeros((len(batch), n_depths, 2))
        for feature_index, threshold, left, right, class_probs, leaf_ids in trees:
            nodes = np.zeros(len(batch), np.int32)
            for _ in range(max_depth):
                nodes = np.where(
                    values[row_offsets + feature_index[nodes]] <= threshold[nodes],
                    left[nodes],
                    right[nodes],
                )
            votes += class_probs[leaf_ids[nodes]]
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * n_depths
        return pa.ListArray.from_arrays(
            offsets, (votes[..., 1] / votes.sum(axis=2)).ravel()
        )

    return df.withColumn(
        output_col, predict_probabilities(vector_to_array(F.col(FEATURES_COL)))
    )


def with_treewise_probability(
    df: DataFrame,
    model: RandomForestClassificationModel,
    output_col: str,
    class_index: int,
) -> DataFrame:
    """Add a class probability column, scoring each tree separately so no task deserializes the whole forest.

    Votes are computed eagerly and summed in tree order to match the forest's output bit for bit.
    """
    spark, trees = df.sparkSession, model.trees
    indexed_df = checkpoint_df(df.withColumn("_row", F.monotonically_increasing_id()))
    concurrency = min(len(trees), _MAX_CONCURRENT_TREES)
    # Use at least two tasks per tree, because Spark reads a union of single-partition inputs in one task.
    n_tasks = max(
        2,
        spark.sparkContext.defaultParallelism / concurrency,
        indexed_df.count() / _MAX_ROWS_PER_TASK,
    )
    features_df = indexed_df.select("_row", FEATURES_COL).coalesce(math.ceil(n_tasks))

    def score_tree(tree_index: int) -> DataFrame:
        tree = trees[tree_index]
        raw_only_params = {
            tree.rawPredictionCol: "counts",
            tree.probabilityCol: "",
            tree.predictionCol: "",
        }
        counts_df = tree.transform(features_df, raw_only_params).select(
            "_row", vector_to_array(F.col("counts")).alias("counts")
        )
        probs_sql = ", ".join(
            f"coalesce(try_divide(counts[{k}], counts[0] + counts[1]), 0) AS p{k}"
            for k in (0, 1)
        )
        return checkpoint_df(
            counts_df.selectExpr(
                "_row", f"struct({tree_index} AS tree, {probs_sql}) AS vote"
            )
        )

    votes_df = union_all(
        map_concurrently(spark, score_tree, range(len(trees)), concurrency)
    )
    row_votes_df = (
        votes_df.repartition("_row")
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list("vote")).alias("votes"))
    )
    sums = [
        F.aggregate(f"votes.p{k}", F.lit(0.0), lambda acc, x: acc + x) for k in (0, 1)
    ]
    probabilities_df = row_votes_df.select(
        "_row", (sums[class_index] / (sums[0] + sums[1])).alias(output_col)
    )
    return indexed_df.join(probabilities_df.hint("merge"), "_row").drop("_row")
