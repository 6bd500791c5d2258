"""Jobs for model training, scoring, explanation and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators import history
from basketcast.operators.baskets import evaluation
from basketcast.operators.features import table
from basketcast.operators.features.names import (
    CANDIDATE_KEYS,
    ABLATION_INPUTS,
    FEATURES,
    LABEL,
    MODEL_INPUTS,
)
from basketcast.operators.model import (
    calibration,
    empty_orders,
    inspection,
    metrics,
    splitting,
    tree_tables,
    validation,
)
from basketcast.operators.model.boosting import (
    FINAL_SETTINGS,
    FINE_SETTINGS,
    VALIDATION_SETTINGS,
    BoostingSettings,
    ReorderModel,
)
from basketcast.plans import features
from basketcast.session import map_concurrently, run_concurrently
from basketcast.sources.csv_files import write_baskets, write_csv
from basketcast.sources.tables import Tables, open_tables, store_table
from basketcast.sources.workspace import materialize, output_folder


def train_reorder_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = FINAL_SETTINGS,
) -> DataFrame:
    """Train the reorder model on all labelled candidates, save it, and report its fit."""
    train_df = _load_train_set(spark, data_dir)
    model = ReorderModel.fit(train_df, settings)
    model.save(spark, _model_folder(spark, output_dir))
    return inspection.fit_report(model, train_df)


def score_candidates(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingSettings = FINAL_SETTINGS,
) -> DataFrame:
    """Score every test candidate with the model saved in ``model_dir``, or train and save one.

    The features are built with the options that the model was trained with.
    """
    model, candidates_df = _load_model_and_test_set(
        spark, data_dir, model_dir, settings
    )
    return model.score(candidates_df).select(*CANDIDATE_KEYS, "score")


def explain_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingSettings = FINAL_SETTINGS,
) -> DataFrame:
    """Compute feature contributions to each test candidate's score, using a saved or new model."""
    model, candidates_df = _load_model_and_test_set(
        spark, data_dir, model_dir, settings
    )
    return tree_tables.explain_scores(model, candidates_df).drop(*model.inputs)


def export_reorder_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: BoostingSettings = FINE_SETTINGS,
) -> DataFrame:
    """Export a model to ``trees.parquet``, a node table that any engine can use for scoring.

    Without ``model_dir``, train a model with fine-grained split thresholds and a learned default
    direction for nulls, and save it next to the table. Each node includes its training row count.
    """
    output_path = output_folder(spark, output_dir, "trees")
    model, train_df = _get_model_and_train_set(spark, data_dir, model_dir, settings)
    if not model_dir:
        model.save(spark, _model_folder(spark, output_path))
    nodes_df = tree_tables.node_table(spark, model).drop("fitted_rows")
    return store_table(
        tree_tables.with_row_counts(nodes_df, train_df), output_path, "trees"
    )


def training_logloss(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingSettings = FINAL_SETTINGS,
) -> DataFrame:
    """Report the training losses after each boosting round of a saved or new model."""
    model, train_df = _get_model_and_train_set(spark, data_dir, model_dir, settings)
    return inspection.loss_by_round(model, train_df).withColumnRenamed(
        "row_count", "train_rows"
    )


def importance_table(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingSettings = FINAL_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write gain, cover and frequency of a saved or a new model's inputs as ``importance.csv``."""
    if model_dir:
        model = ReorderModel.load(spark, model_dir)
    else:
        model = ReorderModel.fit(_load_train_set(spark, data_dir), settings)
    train_row_count = F.lit(model.train_rows).cast("long")
    importance_df = inspection.feature_importance(spark, model).withColumn(
        "train_rows", train_row_count
    )
    write_csv(
        importance_df, output_folder(spark, output_dir, "importance"), "importance.csv"
    )
    return importance_df


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingSettings = FINAL_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank the features of a saved or new model by their share of total split gain."""
    importance_df = importance_table(spark, data_dir, model_dir, settings, output_dir)
    return importance_df.select("feature", "input_number", "gain", "gain_rank")


def feature_split_usage(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingSettings = FINAL_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the split count and covered rows for each feature of a saved or new model."""
    importance_df = importance_table(spark, data_dir, model_dir, settings, output_dir)
    usage_cols = ["split_count", "covered_rows", "frequency", "cover"]
    return importance_df.select("feature", "train_rows", *usage_cols)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training rows 60/40 into fit and holdout sets, stratified by label."""
    labelled_df = table.select_labelled_candidates(
        features.attach_labels(spark, data_dir)
    )
    products_df = open_tables(spark, data_dir).products
    train_df = labelled_df.join(products_df, "product_id", "left_semi").select(
        *CANDIDATE_KEYS, LABEL
    )
    return splitting.stratified_split(materialize(train_df, "labels"))


def split_orders_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split train orders 60/40 at the order level, stratified by reorder count quartile.

    Use this split for basket evaluation, which needs all of an order's candidates in the same set.
    """
    tables = open_tables(spark, data_dir)
    orders_df = materialize(
        history.count_reorders(tables.order_headers, tables.train_lines), "sizes"
    )
    stratified_df = splitting.with_quantile_strata(orders_df, "reorders")
    return splitting.stratified_split(stratified_df, label="stratum", keys=["order_id"])


def holdout_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = VALIDATION_SETTINGS,
) -> DataFrame:
    """Fit on 60% of the training rows and report the confusion matrix on the other 40%.

    The validation model's feature importances are written to ``importance.csv``.
    """
    holdout = validation.Holdout.draw(features.train_set(spark, data_dir))
    model = holdout.fit(settings)
    output_path = output_folder(spark, output_dir, "validation")
    write_csv(
        inspection.feature_importance(spark, model), output_path, "importance.csv"
    )
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return metrics.compute_confusion_matrix(holdout.predictions(model)).select(
        "positive_class",
        F.lit(model.train_rows).cast("long").alias("fit_rows"),
        (tp + fp + fn + tn).alias("holdout_rows"),
        (tp + fn).alias("holdout_positives"),
        *(tp, fp, fn, tn),
        *("accuracy", "kappa", "sensitivity", "specificity"),
    )


def holdout_scores(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = VALIDATION_SETTINGS
) -> DataFrame:
    """Return out-of-sample scores for the holdout rows and null scores for the fit rows."""
    holdout = validation.Holdout.draw(features.train_set(spark, data_dir))
    predictions_df = holdout.predictions(holdout.fit(settings))
    combined_df = predictions_df.unionByName(holdout.fit_rows, allowMissingColumns=True)
    return combined_df.select(
        *CANDIDATE_KEYS, LABEL, "split_name", "score", "predicted"
    )


def ablate_features(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = VALIDATION_SETTINGS
) -> DataFrame:
    """Compare holdout error for all 47 features, the 28 model inputs, and an ablated set of 25."""
    feature_sets = {
        "full": FEATURES,
        "pruned": MODEL_INPUTS,
        "ablated": [name for name in MODEL_INPUTS if name not in ABLATION_INPUTS],
    }
    return validation.compare_inputs(
        _build_all_features_holdout(spark, data_dir), feature_sets, settings
    )


def eliminate_features(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = VALIDATION_SETTINGS
) -> DataFrame:
    """Run recursive feature elimination, dropping one feature per refit until 28 of 47 remain."""
    holdout = _build_all_features_holdout(spark, data_dir)
    return validation.eliminate_features(holdout, FEATURES, settings=settings)


def tune_reorder_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = VALIDATION_SETTINGS
) -> DataFrame:
    """Tune tree depth and learning rate on a holdout set."""
    holdout = validation.Holdout.draw(features.train_set(spark, data_dir))
    return validation.tune(holdout, settings=settings)


def compare_split_settings(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = VALIDATION_SETTINGS
) -> DataFrame:
    """Test whether finer split thresholds or a learned direction for nulls reduce holdout error."""
    holdout = validation.Holdout.draw(features.train_set(spark, data_dir))
    return validation.compare_splitting(holdout, settings=settings)


def choose_boosting_rounds(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FINAL_SETTINGS
) -> DataFrame:
    """Select the number of boosting rounds by early stopping on holdout error."""
    holdout = validation.Holdout.draw(features.train_set(spark, data_dir))
    return validation.choose_rounds(holdout, settings)


def cross_validate_baskets(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = VALIDATION_SETTINGS
) -> DataFrame:
    """Estimate end-to-end mean basket F1 with cross-validation grouped by customer."""
    labelled_df = table.select_labelled_candidates(
        features.prune_features(spark, data_dir)
    )
    return validation.cross_validate_baskets(labelled_df, settings=settings)


def backtest_reorder_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = VALIDATION_SETTINGS
) -> DataFrame:
    """Train on the history as of one order earlier, and evaluate on the subsequent orders."""
    current_tables = open_tables(spark, data_dir)
    snapshot = history.hold_out_last_orders(
        current_tables.order_headers, current_tables.prior_lines
    )
    snapshot_tables = Tables(
        {"products": current_tables.products, **snapshot._asdict()}.get
    )
    train_df, eval_df = map_concurrently(
        spark,
        lambda tables: table.select_training_rows(table.build_feature_table(tables)),
        [snapshot_tables, current_tables],
    )
    return validation.backtest(train_df, eval_df, settings)


def baskets_with_learned_none(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = FINAL_SETTINGS,
    fold_settings: BoostingSettings = VALIDATION_SETTINGS,
) -> DataFrame:
    """Compare baskets selected using learned and derived no-reorder probabilities.

    Train orders are evaluated out of fold, with folds grouped by customer. Both mean F1 scores are
    written to ``mean_f1.csv``, and the baskets for test orders to ``baskets.csv``.
    """
    candidates_df = materialize(features.prune_features(spark, data_dir), "candidates")
    labelled_df = table.select_labelled_candidates(candidates_df)
    model, train_scores_df, none_estimates_df = run_concurrently(
        spark,
        lambda: ReorderModel.fit(labelled_df, settings),
        lambda: validation.out_of_fold_scores(labelled_df, settings=fold_settings),
        lambda: empty_orders.estimate_none_unseen(
            _load_labelled_orders(spark, data_dir)
        ),
    )
    test_scores_df = model.score(table.select_scoring_rows(candidates_df)).select(
        *CANDIDATE_KEYS, "score"
    )
    scores_df = train_scores_df.unionByName(test_scores_df, allowMissingColumns=True)
    scores_df = materialize(scores_df.join(none_estimates_df, "order_id"), "scores")
    orders_df = materialize(evaluation.compare_none_estimates(scores_df), "baskets")

    output_path = output_folder(spark, output_dir, "baskets")
    mean_f1_exprs = (F.avg(name).alias(f"mean_{name}") for name in ("f1", "derived_f1"))
    write_csv(
        orders_df.agg(F.count("f1").alias("train_orders"), *mean_f1_exprs),
        output_path,
        "mean_f1.csv",
    )
    write_baskets(orders_df.where(F.col("eval_set") == history.TEST), output_path)
    return orders_df


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic mapping from raw scores to probabilities and apply it to all candidates."""
    return calibration.calibrate_scores(open_tables(spark, data_dir).external_scores)


def none_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and predict the no-reorder probability of every train and test order."""
    orders_df = _load_labelled_orders(spark, data_dir)
    return empty_orders.estimate_none(orders_df, orders_df)


def _load_labelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles_df = features.user_profile(spark, data_dir)
    orders_df = empty_orders.label_empty_orders(
        profiles_df, open_tables(spark, data_dir).train_lines
    )
    return materialize(orders_df, "labelled-orders")


def _load_train_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(features.train_set(spark, data_dir), "train")


def _get_model_and_train_set(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    settings: BoostingSettings,
) -> tuple[ReorderModel, DataFrame]:
    if not model_dir:
        train_df = _load_train_set(spark, data_dir)
        return ReorderModel.fit(train_df, settings), train_df
    model = ReorderModel.load(spark, model_dir)
    return model, table.select_training_rows(
        model.features(open_tables(spark, data_dir)), model.inputs
    )


def _load_model_and_test_set(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    settings: BoostingSettings,
) -> tuple[ReorderModel, DataFrame]:
    if model_dir:
        model = ReorderModel.load(spark, model_dir)
        candidates_df = model.features(open_tables(spark, data_dir), labelled=False)
    else:
        model_dir = _model_folder(spark, None)
        candidates_df = features.prune_features(spark, data_dir)
        train_df = materialize(table.select_training_rows(candidates_df), "train")
        ReorderModel.fit(train_df, settings).save(spark, model_dir)
        model = ReorderModel.load(spark, model_dir)
    return model, table.select_scoring_rows(candidates_df, model.inputs)


def _build_all_features_holdout(
    spark: SparkSession, data_dir: str
) -> validation.Holdout:
    candidates_df = table.build_feature_table(
        open_tables(spark, data_dir), descriptive=True
    )
    return validation.Holdout.draw(table.select_training_rows(candidates_df, FEATURES))


def _model_folder(spark: SparkSession, output_dir: str | None) -> str:
    return f"{output_folder(spark, output_dir, 'training')}/model"
