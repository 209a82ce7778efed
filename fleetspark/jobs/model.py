"""Jobs of the load classifier: split, class weight, fitted preprocessing, training, scoring,
and evaluation of stored model runs."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import metrics
from fleetspark.operators import preprocessing as prep
from fleetspark.operators.model import (BoosterParams, LoadModel, class_weight as weight_of,
                                        fit_load_classifier, preprocessing_stages, score,
                                        sparse_parts)
from fleetspark.operators.labels import fill_label_gaps, vehicle_sequence
from fleetspark.plans import features as feature_plan
from fleetspark.plans import training as plan
from fleetspark.schema import CATEGORICAL_FEATURES, INTERVAL_FEATURES, NUMERIC_FEATURES
from fleetspark.session import use_utc, work_dir
from fleetspark.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "duty_readings")


def _features(spark, data_dir):
    return plan.feature_table(_readings(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.split_rows(_features(spark, data_dir)).select("reading_id", "label", "split")


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    neg, pos, w = weight_of(_features(spark, data_dir))
    return spark.createDataFrame([(neg, pos, w)], "negatives bigint, positives bigint, weight double")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = _readings(spark, data_dir)
    loaded, null_vehicle = (readings.filter(F.col("category") == "forklifts")
                            .agg(F.count("*"), F.count_if(F.col("vehicle_id").isNull())).first())
    labelled = feature_plan.forklift_readings(readings).select("reading_id", "vehicle_id", "loaded", "ts_ms")
    repaired = fill_label_gaps(vehicle_sequence(labelled)).filter(F.col("filled")).count()
    left = _features(spark, data_dir).count()
    test = math.ceil(round(0.2 * left, 9))
    return spark.createDataFrame(
        [(loaded, null_vehicle, repaired, left, left - test, test)],
        "rows_loaded bigint, rows_null_vehicle bigint, labels_repaired bigint, rows_left bigint, "
        "train_rows bigint, test_rows bigint")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    modes = prep.fit_modes(_features(spark, data_dir), CATEGORICAL_FEATURES)
    return spark.createDataFrame(modes, "feature string, fill_value string, n_null bigint")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    means = prep.fit_means(_features(spark, data_dir), INTERVAL_FEATURES + NUMERIC_FEATURES)
    return spark.createDataFrame(means, "feature string, mean double, n_null bigint")


def _imputed(spark, data_dir):
    f = _features(spark, data_dir)
    cont = INTERVAL_FEATURES + NUMERIC_FEATURES
    means = {c: m for c, m, _ in prep.fit_means(f, cont)}
    return f.select(*[F.coalesce(F.col(c).cast("double"), F.lit(means[c])).alias(c)
                      for c in cont])


def robust_scale(spark: SparkSession, data_dir: str, approximate: bool = False) -> DataFrame:
    imp = _imputed(spark, data_dir)
    fit = prep.fit_quantiles_approx if approximate else prep.fit_quantiles_exact
    q = fit(imp, INTERVAL_FEATURES)
    rows = []
    for c in INTERVAL_FEATURES:
        q1, med, q3 = q[c]
        rows.append((c, q1, med, q3, prep.scale_or_one(None if q1 is None else q3 - q1)))
    return spark.createDataFrame(rows, "feature string, q1 double, median double, q3 double, "
                                       "scale double")


def robust_scale_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return robust_scale(spark, data_dir, approximate=True)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    std = prep.fit_pop_std(_imputed(spark, data_dir), NUMERIC_FEATURES)
    rows = [(c, std[c], prep.scale_or_one(std[c])) for c in NUMERIC_FEATURES]
    return spark.createDataFrame(rows, "feature string, std double, scale double")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    stages = preprocessing_stages()[:2]  # imputer and indexer
    indexer = Pipeline(stages=stages).fit(plan.model_rows(_features(spark, data_dir))).stages[1]
    rows = []
    for feature, labels in zip(CATEGORICAL_FEATURES, indexer.labelsArray):
        for slot, value in enumerate(labels):
            rows.append((feature, value[len(prep.CATEGORY_PREFIX):], slot, len(labels)))
    return spark.createDataFrame(rows, "feature string, value string, slot int, width int")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = plan.model_rows(_features(spark, data_dir))
    model = Pipeline(stages=preprocessing_stages()).fit(rows)
    return sparse_parts(model, rows).select("reading_id", "width", "indices", "vals")


def _split_and_fit(spark, data_dir, params):
    features = _features(spark, data_dir)
    _, _, weight = weight_of(features)
    split = plan.split_rows(features)
    model = fit_load_classifier(split.filter(F.col("split") == "train"), weight, params)
    return features, split, model


def train_load_classifier(spark: SparkSession, data_dir: str,
                          params: BoosterParams = BoosterParams()) -> DataFrame:
    """Fits on the training rows, saves the model, and scores the held-out rows with it."""
    _, split, model = _split_and_fit(spark, data_dir, params)
    model.save(work_dir(spark, "load_model"))
    test = split.filter(F.col("split") == "test")
    return score(model, test).select("reading_id", F.col("label").cast("int").alias("label"),
                                     F.col("probability_1").alias("probability"),
                                     F.col("predicted").alias("prediction"))


def score_saved_model(spark: SparkSession, data_dir: str,
                      params: BoosterParams = BoosterParams()) -> DataFrame:
    """Saves the fitted model, loads it back and scores every feature row."""
    features, _, model = _split_and_fit(spark, data_dir, params)
    path = work_dir(spark, "load_model")
    model.save(path)
    reloaded = LoadModel.load(spark, path)
    return score(reloaded, plan.model_rows(features)).select(
        "reading_id", F.col("probability_1").alias("probability"),
        F.col("predicted").alias("prediction"))


def predict_missing_loads(spark: SparkSession, data_dir: str,
                          params: BoosterParams = BoosterParams()) -> DataFrame:
    """Whether forklifts carried a load where their sensor gave no value, by the saved model."""
    _, _, model = _split_and_fit(spark, data_dir, params)
    path = work_dir(spark, "load_model")
    model.save(path)
    rows = plan.model_rows(feature_plan.unlabelled_features(_readings(spark, data_dir)))
    return score(LoadModel.load(spark, path), rows).select(
        "reading_id", "vehicle_id", F.col("probability_1").alias("probability"),
        F.col("predicted").alias("prediction"))


def train_and_evaluate(spark: SparkSession, data_dir: str,
                       params: BoosterParams = BoosterParams()) -> DataFrame:
    run = plan.train_and_evaluate(_readings(spark, data_dir), work_dir(spark, "load_model"), params)
    return spark.createDataFrame(run.report, "kind string, name string, value string")


def _scored(spark, data_dir):
    return metrics.scored_rows(read_table(spark, data_dir, "load_scores"),
                               read_table(spark, data_dir, "duty_readings"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_scored(spark, data_dir))


def positive_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.positive_class_metrics(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_scored(spark, data_dir))


def choose_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score threshold with the best F1 for each stored run, before it is put to use."""
    return metrics.best_thresholds(_scored(spark, data_dir))
