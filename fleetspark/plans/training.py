"""Training job: features, split, class weight, fit, save and reload, evaluate, report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators import metrics
from fleetspark.operators.model import BoosterParams, LoadModel, class_weight, fit_load_classifier, score
from fleetspark.operators.split import stratified_split
from fleetspark.plans.features import build_features
from fleetspark.schema import CATEGORICAL_FEATURES, INTERVAL_FEATURES, NUMERIC_FEATURES
from fleetspark.session import checkpoint

MODEL_COLUMNS = ["reading_id", "label", *CATEGORICAL_FEATURES, *INTERVAL_FEATURES,
                 *NUMERIC_FEATURES]


def feature_table(readings: DataFrame) -> DataFrame:
    """The feature rows, materialised once for every later step."""
    return checkpoint(build_features(readings))


def model_rows(features: DataFrame) -> DataFrame:
    return features.select("reading_id", F.col("loaded").alias("label"),
                           *CATEGORICAL_FEATURES, *INTERVAL_FEATURES, *NUMERIC_FEATURES)


def split_rows(features: DataFrame, seed: int = 42) -> DataFrame:
    return checkpoint(stratified_split(model_rows(features), seed=seed))


@dataclass
class TrainingRun:
    model: LoadModel
    model_path: str
    split: DataFrame
    test_scores: DataFrame    # reading_id, label, probability, prediction (reloaded model)
    report: list[tuple[str, str, str]]


def _fmt(v) -> str:
    if isinstance(v, float):
        return repr(v)
    return str(v)


def train_and_evaluate(readings: DataFrame, model_dir: str,
                       params: BoosterParams = BoosterParams(), seed: int = 42) -> TrainingRun:
    features = feature_table(readings)
    neg, pos, weight = class_weight(features)
    split = split_rows(features, seed)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    model = fit_load_classifier(train, weight, params)
    model.save(model_dir)
    reloaded = LoadModel.load(readings.sparkSession, model_dir)
    scored = score(reloaded, test).select(
        "reading_id", F.col("label").cast("int").alias("label"),
        F.col("probability_1").alias("probability"), F.col("predicted").alias("prediction"))
    scored = checkpoint(scored)
    evaluated = scored.select(F.lit("holdout").alias("run_name"), "label", "prediction",
                              F.col("probability").alias("score"))
    # The evaluation is kept beside the model: confusion counts and the per-class report.
    metrics.confusion_matrix(evaluated).write.parquet(f"{model_dir}_evaluation/confusion_matrix")
    metrics.classification_report(evaluated).write.parquet(
        f"{model_dir}_evaluation/classification_report")
    pcm = metrics.positive_class_metrics(evaluated).first()
    n_test = test.count()
    n_rows = neg + pos
    p = params.as_dict()
    report = [
        ("param", "objective", p["objective"]),
        ("param", "learning_rate", _fmt(p["learning_rate"])),
        ("param", "max_depth", _fmt(p["max_depth"])),
        ("param", "n_trees", _fmt(p["n_trees"])),
        ("param", "subsample", _fmt(p["subsample"])),
        ("param", "colsample", _fmt(p["colsample"])),
        ("param", "min_child_weight", _fmt(int(p["min_child_weight"])
                                           if float(p["min_child_weight"]).is_integer()
                                           else p["min_child_weight"])),
        ("param", "min_split_gain", _fmt(p["min_split_gain"])),
        ("param", "pos_weight", _fmt(weight)),
        ("size", "train_rows", str(n_rows - n_test)),
        ("size", "test_rows", str(n_test)),
        ("features", "categorical", ",".join(CATEGORICAL_FEATURES)),
        ("features", "interval", ",".join(INTERVAL_FEATURES)),
        ("features", "numeric", ",".join(NUMERIC_FEATURES)),
        ("metric", "f1", _fmt(pcm["f1"])),
        ("metric", "precision_1", _fmt(pcm["precision_1"])),
        ("metric", "recall_1", _fmt(pcm["recall_1"])),
        ("metric", "f1_1", _fmt(pcm["f1_1"])),
    ]
    return TrainingRun(model=model, model_path=model_dir, split=split, test_scores=scored,
                       report=report)
