"""Parse a classifier saved by XGBoost's ``save_model("model.json")`` without depending on XGBoost."""

import json
import math
from collections.abc import Sequence
from graphlib import TopologicalSorter

import numpy as np

from candlewatch.config import FEATURE_COLUMNS
from candlewatch.models.trees import ModelError, Node, TreeModel


def read_model(
    content: bytes | str, name: str, use_best_iteration: bool = False
) -> TreeModel:
    """Parse the saved trees and prepend one for the base margin. Raises ``ModelError`` for invalid or unsupported content.

    Features are matched by name, case-insensitively, or by position if the model was trained without names.
    ``use_best_iteration`` drops the trees that were added after the best early stopping iteration.
    """
    try:
        return TreeModel(
            name, _parse_trees(json.loads(content)["learner"], use_best_iteration)
        )
    except ModelError:
        raise
    except (
        ValueError,
        LookupError,
        TypeError,
        AttributeError,
        ArithmeticError,
    ) as error:
        raise ModelError(f"{name} is no readable XGBoost model: {error!r}") from error


def _parse_trees(learner: dict, use_best_iteration: bool) -> list[list[Node]]:
    booster = learner["gradient_booster"]
    model_params = learner["learner_model_param"]
    if (booster.get("name", "gbtree"), learner["objective"]["name"]) != (
        "gbtree",
        "binary:logistic",
    ):
        raise ModelError(
            "only gbtree models with the objective binary:logistic can be imported"
        )
    feature_names = [feature.lower() for feature in learner.get("feature_names") or ()]
    if not feature_names and int(model_params["num_feature"]) != len(FEATURE_COLUMNS):
        raise ModelError(
            f"a model without feature names must take exactly {len(FEATURE_COLUMNS)} inputs"
        )

    trees = booster["model"]["trees"]
    if use_best_iteration and (
        best_iteration := learner.get("attributes", {}).get("best_iteration")
    ):
        trees = trees[
            : (int(best_iteration) + 1)
            * int(booster["model"]["gbtree_model_param"]["num_parallel_tree"])
        ]
    base_score = float(model_params["base_score"].strip("[]"))
    return [
        [Node.leaf(math.log(base_score / (1 - base_score)))],
        *(_parse_nodes(tree, feature_names or FEATURE_COLUMNS) for tree in trees),
    ]


def _parse_nodes(tree: dict, feature_names: Sequence[str]) -> list[Node]:
    """Return the nodes reachable from the root, with parents before their children.

    A split's weight is the mean of its children's weights, weighted by their training cover (``sum_hessian``).
    """
    children, stack = {}, [0]
    while stack:
        if (index := stack.pop()) not in children:
            left = tree["left_children"][index]
            right = tree["right_children"][index]
            children[index] = (left, right) if left >= 0 else ()
            stack += children[index]
    bottom_up_order = list(TopologicalSorter(children).static_order())
    positions = {
        index: position for position, index in enumerate(reversed(bottom_up_order))
    }
    if any(tree.get("split_type", ())):
        raise ModelError("categorical splits cannot be imported")

    nodes = {}
    values = np.float32(tree["split_conditions"]).tolist()
    covers = tree.get("sum_hessian")
    for index in bottom_up_order:
        if not children[index]:
            nodes[index] = Node.leaf(values[index])
            continue
        child_covers = [covers[child] if covers else 0 for child in children[index]]
        weight = np.average(
            [nodes[child].weight for child in children[index]],
            weights=child_covers if any(child_covers) else None,
        )
        feature = feature_names[tree["split_indices"][index]]
        nodes[index] = Node(
            feature, values[index], *map(positions.get, children[index]), float(weight)
        )
    return [nodes[index] for index in positions]
