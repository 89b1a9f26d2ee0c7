"""Train MLlib gradient-boosted trees on a bounded sample and compile them to a single SQL scoring expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_if, xxhash64

from tabwright.functions import sql
from tabwright.functions.numeric import sigmoid
from tabwright.session import checkpoint, new_scratch_dir

MAX_TRAINING_ROWS = 50_000


def _tree_sql(
    nodes: Mapping[int, Row], features: Sequence[str], node_id: int = 0
) -> str:
    node = nodes[node_id]
    if node.leftChild < 0:
        return sql.literal(node.prediction)
    feature = features[node.split.featureIndex]
    threshold = node.split.leftCategoriesOrThreshold[0]
    left, right = (
        _tree_sql(nodes, features, child) for child in (node.leftChild, node.rightChild)
    )
    return f"if({sql.quote(feature)} <= {sql.literal(threshold)}, {left}, {right})"


def fit_probability_sql(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int,
    max_depth: int,
    max_rows: int = MAX_TRAINING_ROWS,
) -> str:
    """Fit a classifier on numeric ``features`` and return SQL for the probability that the boolean ``label`` is true.

    Training uses the ``max_rows`` rows with the smallest hashes, so the sample is independent of partitioning. Unless
    it contains both classes, the result is a constant: the smoothed positive rate, which is 0.5 for empty input.
    """
    columns = [col(name).cast("double") for name in (*features, label)]
    sample_df = checkpoint(
        df.orderBy(xxhash64(*df.columns)).limit(max_rows).select(*columns)
    )
    n_rows, n_positive = sample_df.agg(count("*"), count_if(col(label) == 1)).first()
    if n_positive in (0, n_rows):
        return sql.literal((n_positive + 1) / (n_rows + 2))
    train_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(sample_df)
    model = GBTClassifier(
        labelCol=label, maxIter=trees, maxDepth=max_depth, stepSize=0.5, seed=42
    ).fit(train_df)
    model_dir = new_scratch_dir(df.sparkSession, "trees")
    model.write().save(model_dir)
    nodes = [{} for _ in range(trees)]
    for tree_id, node in (
        df.sparkSession.read.parquet(f"{model_dir}/data")
        .select("treeID", "nodeData")
        .collect()
    ):
        nodes[tree_id][node.id] = node
    terms = (
        f"{sql.literal(weight)} * {_tree_sql(tree, features)}"
        for tree, weight in zip(nodes, model.treeWeights)
    )
    # MLlib's margin is half the log-odds. Codegen for a plain sum of the trees would exceed the JVM method size limit.
    return f"aggregate({sql.array(terms)}, 0D, (margin, term) -> margin + term, margin -> {sigmoid('(2 * margin)')})"
