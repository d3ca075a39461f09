"""Boosted trees that are stored as table rows and scored inside the JVM.

The trees are embedded in the query plan as a single literal and traversed by a fixed expression. Planning time
therefore does not grow with the model, and scoring needs neither a join nor a Python UDF.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    element_at,
    explode,
    expr,
    flatten,
    from_json,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from candlewatch.config import FEATURE_COLUMNS

# Limits how much of the model table is collected to the driver and embedded in a query plan.
MAX_NODES = 1_000_000

_STORED_NODE_SCHEMA = "struct<feature: string, threshold: float, yes_pos: int, no_pos: int, weight: double>"
_SCORING_NODE_SCHEMA = (
    "struct<feature: int, threshold: double, yes_pos: int, no_pos: int, weight: double>"
)


class ModelError(ValueError):
    """Raised when a model is missing or cannot be scored."""


class Node(NamedTuple):
    """A split node, or a leaf if only ``weight`` is set. ``yes_pos`` is taken if the feature is below the threshold."""

    feature: str | None
    threshold: float | None
    yes_pos: int | None
    no_pos: int | None
    weight: float

    @classmethod
    def leaf(cls, weight: float) -> "Node":
        """Create a leaf node with the given weight."""
        return cls(None, None, None, None, weight)


@dataclass(frozen=True)
class TreeModel:
    """A binary classifier whose margin is the sum of the leaf weights reached across its trees."""

    name: str
    trees: Sequence[Sequence[Node]]

    def __post_init__(self) -> None:
        if not self.trees or not all(self.trees):
            raise ModelError(f"model {self.name!r} is missing or has an empty tree")
        unknown_features = {node.feature for tree in self.trees for node in tree} - {
            None,
            *FEATURE_COLUMNS,
        }
        if unknown_features:
            raise ModelError(
                f"model {self.name!r} names unknown features: {', '.join(sorted(unknown_features))}"
            )
        for tree in self.trees:
            for position, node in enumerate(tree):
                valid_child_positions = range(position + 1, len(tree))
                if node.feature and not (
                    node.yes_pos in valid_child_positions
                    and node.no_pos in valid_child_positions
                ):
                    raise ModelError(
                        f"model {self.name!r} has a split that does not lead to two later nodes"
                    )

    def margin(self) -> Column:
        """Return an expression that computes the model's margin from the twenty feature columns."""

        def find_leaf(tree: Column, inputs: Column) -> Column:
            return aggregate(
                self._levels(), tree[0], lambda node, _: _next_node(tree, node, inputs)
            )

        def sum_leaf_weights(inputs: Column) -> Column:
            return aggregate(
                self._literal(),
                lit(0.0),
                lambda acc, tree: acc + find_leaf(tree, inputs)["weight"],
            )

        return _with_inputs(sum_leaf_weights)

    def moves(self) -> Column:
        """Return each step of a row's decision paths: the ``feature`` index tested and the weight change (``credit``)."""

        def trace_decision_path(tree: Column, inputs: Column) -> Column:
            def extend_path(path: Column, _: Column) -> Column:
                return concat(
                    path, array(_next_node(tree, element_at(path, -1), inputs))
                )

            def to_contribution(node: Column) -> Column:
                weight_delta = _next_node(tree, node, inputs)["weight"] - node["weight"]
                return struct(
                    node["feature"].alias("feature"), weight_delta.alias("credit")
                )

            return transform(
                aggregate(self._levels(), F.slice(tree, 1, 1), extend_path),
                to_contribution,
            )

        return _with_inputs(
            lambda inputs: flatten(
                transform(
                    self._literal(), lambda tree: trace_decision_path(tree, inputs)
                )
            )
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to one model table row per tree, including the ordered feature names."""
        tree_cols = posexplode(_as_literal(self.trees, _STORED_NODE_SCHEMA)).alias(
            "tree_id", "nodes"
        )
        metadata_cols = lit(self.name).alias("model_name"), lit(
            list(FEATURE_COLUMNS)
        ).alias("feature_names")
        return spark.range(1, numPartitions=1).select(tree_cols, *metadata_cols)

    def _literal(self) -> Column:
        """Encode the trees with feature indices. Leaves point to themselves, so all traversals can have equal length."""

        def to_scoring_node(position: int, node: Node) -> Node:
            if node.feature is None:
                return Node(0, 0.0, position, position, node.weight)
            return node._replace(feature=FEATURE_COLUMNS.index(node.feature))

        return _as_literal(
            [
                [to_scoring_node(*entry) for entry in enumerate(tree)]
                for tree in self.trees
            ],
            _SCORING_NODE_SCHEMA,
        )

    def _levels(self) -> Column:
        return expr(f"array_repeat(0, {max(map(_tree_depth, self.trees))})")


def load_models(
    model_trees: DataFrame, names: Sequence[str] | None = None
) -> list[TreeModel]:
    """Load the named models from a model table in the given order. By default, load all models sorted by name."""
    if names is not None:
        model_trees = model_trees.filter(col("model_name").isin(*names))
    n_nodes = model_trees.selectExpr(
        "coalesce(sum(greatest(size(nodes), 1)), 0)"
    ).collect()[0][0]
    if n_nodes > MAX_NODES:
        raise ModelError(f"{n_nodes} tree nodes are too many to score at once")
    trees_by_model = defaultdict(list)
    for row in sorted(model_trees.collect(), key=lambda row: row.tree_id):
        trees_by_model[row.model_name].append([Node(*node) for node in row.nodes])
    return [
        TreeModel(name, trees_by_model[name])
        for name in (sorted(trees_by_model) if names is None else names)
    ]


def score(features: DataFrame, model: TreeModel) -> DataFrame:
    """Add the model's ``margin``, the pump ``probability`` and the predicted label ``pumped``."""
    # Filters on a generator's output are not pushed down past it, so the trees are traversed only once per row.
    scored_df = features.withColumn("margin", explode(array(model.margin())))
    return scored_df.withColumns(
        {
            "probability": expr("1 / (1 + exp(-margin))"),
            "pumped": expr("int(margin > 0)"),
        }
    )


def filter_flagged(features: DataFrame, model: TreeModel) -> DataFrame:
    """Return the rows that the model classifies as pumps."""
    return score(features, model).filter("pumped = 1")


def compute_contributions(
    features: DataFrame, model: TreeModel, keys: Sequence[str]
) -> DataFrame:
    """Return one row per input row and feature, with its value and the total margin contribution of its splits."""
    zero_contributions = ", ".join(
        f"struct({index} AS feature, 0D AS credit)"
        for index in range(len(FEATURE_COLUMNS))
    )
    steps_df = features.select(
        *keys,
        expr(f"array({', '.join(FEATURE_COLUMNS)}) AS inputs"),
        inline(concat(model.moves(), expr(f"array({zero_contributions})"))),
    )
    contributions_df = steps_df.groupBy(*keys, "feature").agg(
        expr("first(inputs[feature]) AS feature_value"),
        expr("sum(credit) AS contribution"),
    )
    return contributions_df.withColumn(
        "feature", lit(list(FEATURE_COLUMNS))[col("feature")]
    )


def _as_literal(trees: Sequence[Sequence[Node]], node_schema: str) -> Column:
    trees_json = json.dumps([[node._asdict() for node in tree] for tree in trees])
    return from_json(lit(trees_json), f"array<array<{node_schema}>>")


def _with_inputs(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the single-precision feature array, which is built once per row rather than at every node."""
    inputs_sql = ", ".join(f"double(float({name}))" for name in FEATURE_COLUMNS)
    return transform(expr(f"array(array({inputs_sql}))"), func)[0]


def _next_node(tree: Column, node: Column, inputs: Column) -> Column:
    return tree[
        when(inputs[node["feature"]] < node["threshold"], node["yes_pos"]).otherwise(
            node["no_pos"]
        )
    ]


def _tree_depth(tree: Sequence[Node]) -> int:
    subtree_depths = [0] * len(tree)
    for position in reversed(range(len(tree))):
        node = tree[position]
        if node.feature is not None:
            subtree_depths[position] = 1 + max(
                subtree_depths[node.yes_pos], subtree_depths[node.no_pos]
            )
    return subtree_depths[0]
