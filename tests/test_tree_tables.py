"""Nulls follow a learned branch, and the node table matches model scores and contributions."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from basketcast.operators.features.names import MODEL_INPUTS
from basketcast.operators.model.boosting import FINE_SETTINGS, BoostingSettings
from basketcast.plans import features, modelling
from basketcast.sources.tables import read_table, create_local_table

STUMP_SETTINGS = BoostingSettings(
    rounds=1, max_depth=1, row_sample=1.0, input_sample=1.0
)
FAST_FINE_SETTINGS = replace(
    FINE_SETTINGS, rounds=5, min_leaf_rows=3, split_penalty=0.0
)
FAST_COARSE_SETTINGS = replace(
    FAST_FINE_SETTINGS, max_bins=32, learn_missing_side=False
)


def make_synthetic_df(spark, label_fn):
    """Build labelled rows with a constant feature followed by ``x``, which is null or -5 to 4."""
    values = [None, None, None, *range(-5, 5)] * 40
    rows = [(n, n, 1, x, int(label_fn(x))) for n, x in enumerate(values)]
    return create_local_table(
        spark, rows, "order_id long, product_id long, one int, x int, reordered int"
    )


def reference_contributions(nodes, row):
    """Compute the base score and feature contributions by recursing over a dict of tree nodes."""

    def get_leaves(tree, node_id):
        node = nodes[tree, node_id]
        if node.feature is None:
            return [node]
        return get_leaves(tree, 2 * node_id) + get_leaves(tree, 2 * node_id + 1)

    def get_expected_value(tree, node_id):
        values, weights = zip(*(leaf[-2:] for leaf in get_leaves(tree, node_id)))
        return np.average(values, weights=weights)

    base_score = 0
    contributions = dict.fromkeys(MODEL_INPUTS, 0)
    for tree in {tree for tree, _ in nodes}:
        base_score, node_id = base_score + get_expected_value(tree, 1), 1
        while (node := nodes[tree, node_id]).feature:
            value = row[node.feature]
            goes_left = node.missing_left if value is None else value <= node.threshold
            child_id = 2 * node_id + (not goes_left)
            contributions[node.feature] += get_expected_value(
                tree, child_id
            ) - get_expected_value(tree, node_id)
            node_id = child_id
    return base_score, list(contributions.values())


def test_exported_trees_are_well_formed_on_typical_data(spark, medium_shop):
    settings = replace(FINE_SETTINGS, rounds=8)
    nodes_df = modelling.export_reorder_trees(spark, medium_shop, settings=settings)
    nodes = {(row.tree_number, row.node_id): row for row in nodes_df.collect()}
    train_count = features.train_set(spark, medium_shop).count()
    assert [nodes[tree, 1].row_count for tree in range(1, 9)] == [train_count] * 8
    for (tree, node_id), node in nodes.items():
        children = [nodes.get((tree, 2 * node_id + side)) for side in (0, 1)]
        is_leaf = node.leaf_value is not None
        assert [value is None for value in (*node[2:5], *children)] == [is_leaf] * 5
        assert node_id < 512 and node.row_count >= 26
        assert is_leaf or node[-2:] == tuple(np.add(children[0][-2:], children[1][-2:]))
    assert {node.missing_left for node in nodes.values()} == {None, False, True}


def test_high_scores_are_attributed_to_purchase_frequency(spark, habitual_shop):
    explanations_df = modelling.explain_scores(
        spark, habitual_shop, settings=BoostingSettings(rounds=3)
    )
    high_score_rows = explanations_df.where("raw_score > 0.6").collect()
    assert {row.top_feature for row in high_score_rows} <= {
        "up_orders",
        "up_order_rate",
    }
    mean_label = (
        features.train_set(spark, habitual_shop).agg(F.avg("reordered")).first()[0]
    )
    assert high_score_rows[0].base_score == approx(mean_label, abs=0.02)
