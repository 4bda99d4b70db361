"""Learning jobs: cross-validation, tuning, fitting, calibration and prediction."""

from __future__ import annotations

import datetime as dt
import os
import random
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgrid.operators import calibration as cal
from propgrid.operators.features import fill_categories
from propgrid.operators.metrics import accuracy_metrics, classification_report
from propgrid.operators.model import (BoostParams, ConditionModel, FeatureSpec, balanced_accuracies, fit_model, fit_parts,
                                      fit_without, load_model, predict_proba, sample_params, save_model)
from propgrid.operators.sampling import stratified_folds
from propgrid.plans.common import current_records
from propgrid.plans.features_jobs import features_frame
from propgrid.plans.training import compact_training_table, prepare, read_splits
from propgrid.plans.tuning_jobs import best_of, progress
from propgrid.presets import N_FOLDS, SPLIT_SEED
from propgrid.session import path_exists, scratch_path
from propgrid.sources.sinks import write_csv, write_table
from propgrid.sources.tables import read_table

SPEC = FeatureSpec()


def training_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    features: DataFrame | None = None) -> DataFrame:
    """The prepared training table (written once, read back and cached)."""
    path = prepare(spark, data_dir, out_dir or scratch_path(spark, "prepare"), features=features)
    return read_splits(spark, path).persist()


def stored_best_params(spark: SparkSession, data_dir: str) -> BoostParams:
    row = best_of(read_table(spark, data_dir, "tuning_trials")).first()
    return BoostParams.from_trial(row.asDict()) if row else BoostParams()


def cross_validate_all(train: DataFrame, settings: list[BoostParams], k: int = N_FOLDS,
                       seed: int = SPLIT_SEED) -> list[tuple[float, float]]:
    """Mean balanced accuracy over folds on the fitting rows and on the held-out fold, for each setting.

    The folds of all settings are fitted in the same jobs; each model keeps its best round on the held-out fold.
    """
    folds = stratified_folds(train, SPEC.key, SPEC.label, k, seed).persist()
    plans = [(params, set(range(k)) - {f}, {f}) for params in settings for f in range(k)]
    bins, fits = fit_parts(folds, "fold", plans, SPEC)
    models = [ConditionModel(bins, fit.trees[:fit.kept]) if fit.losses else ConditionModel(bins, []) for fit in fits]
    fitted, held = ([*balanced_accuracies(models, folds, "fold", [plan[side] for plan in plans], SPEC)] for side in (1, 2))
    folds.unpersist()
    return [(sum(fitted[i:i + k]) / k, sum(held[i:i + k]) / k) for i in range(0, len(plans), k)]


def cross_validate(train: DataFrame, params: BoostParams, k: int = N_FOLDS, seed: int = SPLIT_SEED) -> DataFrame:
    """avg_train, avg_valid (mean balanced accuracy over folds) and overfitting_gap."""
    fitted, held = cross_validate_all(train, [params.brisk()], k, seed)[0]
    return train.sparkSession.createDataFrame([(fitted, held, fitted - held)],
                                              "avg_train double, avg_valid double, overfitting_gap double")


def cross_validate_params(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_splits(spark, data_dir).where(F.col("split") == "train")
    return cross_validate(train, stored_best_params(spark, data_dir))


def loss_curve(train: DataFrame, params: BoostParams, k: int = N_FOLDS, seed: int = SPLIT_SEED) -> DataFrame:
    """Weighted log loss of each fold's model after every round, on its own rows and on the fold; ``kept`` marks the best."""
    folds = stratified_folds(train, SPEC.key, SPEC.label, k, seed)
    _, fits = fit_parts(folds, "fold", [(params, set(range(k)) - {f}, {f}) for f in range(k)], SPEC)
    rows = [(f, i, float(learn), float(valid), i == fit.kept)
            for f, fit in enumerate(fits) for i, (learn, valid) in enumerate(fit.losses, 1)]
    return train.sparkSession.createDataFrame(rows, "fold int, round int, train_loss double, valid_loss double, kept boolean")


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the loss of the best stored settings develops with every round, and which round is kept."""
    return loss_curve(training_splits(spark, data_dir).where(F.col("split") == "train"), stored_best_params(spark, data_dir))


TRIAL_COLUMNS = ("number bigint, value double, datetime_start timestamp, datetime_complete timestamp, "
                 "params_iterations bigint, params_depth bigint, params_learning_rate double, "
                 "params_random_strength double, params_bagging_temperature double, params_border_count bigint, "
                 "user_attrs_avg_train double, user_attrs_avg_valid double, user_attrs_overfitting_gap double, "
                 "state string")


def tune(spark: SparkSession, train: DataFrame, history: DataFrame, history_out: str, n_trials: int = 1,
         seed: int = SPLIT_SEED, base: BoostParams = BoostParams()) -> DataFrame:
    """Seeded random search continuing a trial history; every trial is appended as it finishes,
    so a restarted run resumes after the last stored trial number. ``history`` fills ``history_out``
    only when that does not exist yet."""
    if not path_exists(spark, history_out):
        write_table(history.select(*[c.split()[0] for c in TRIAL_COLUMNS.split(", ")]), history_out)
    for _ in range(n_trials):
        done = spark.read.parquet(history_out)
        number = progress(done).select("next_number").first()
        number = number[0] if number else 0
        rng = random.Random(seed * 100003 + int(number))
        params = sample_params(rng, base)
        start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        cv = cross_validate(train, params).first()
        end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = (int(number), cv["avg_valid"], start, end, params.iterations, params.depth, params.learning_rate,
               params.random_strength, params.bagging_temperature, params.border_count, cv["avg_train"],
               cv["avg_valid"], cv["overfitting_gap"], "COMPLETE")
        write_table(spark.createDataFrame([row], TRIAL_COLUMNS), history_out, mode="append")
    return spark.read.parquet(history_out)


def tune_condition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_splits(spark, data_dir).where(F.col("split") == "train")
    history = read_table(spark, data_dir, "tuning_trials").dropDuplicates()
    out = tune(spark, train, history, os.path.join(scratch_path(spark, "tuning"), "trials"), n_trials=1)
    return progress(out)


RUNG_COLUMNS = ("rung int, trial int, rounds int, depth int, learning_rate double, random_strength double, "
                "bagging_temperature double, border_count int, avg_valid double")


def successive_halving(spark: SparkSession, train: DataFrame, history: str, trials: int = 9, rounds: int = 10,
                       keep: int = 3, seed: int = SPLIT_SEED) -> DataFrame:
    """Try ``trials`` random settings with few rounds; the best of every ``keep`` go on with ``keep`` times the rounds.

    Evaluations are appended to the ``history`` folder as soon as they end. A search that starts with an existing history
    only evaluates what is missing there. Returns every evaluation and whether its setting was promoted.
    """
    going, rung, result = list(range(trials)), 0, []
    while going:
        done = ({r.trial: r for r in spark.read.schema(RUNG_COLUMNS).parquet(history).where(F.col("rung") == rung).collect()}
                if path_exists(spark, history) else {})
        missing = [t for t in going if t not in done]
        settings = [sample_params(random.Random(seed * 100003 + t), BoostParams(), rounds * keep ** rung) for t in missing]
        if missing:
            scores = cross_validate_all(train, settings)
            rows = [(rung, t, p.iterations, p.depth, p.learning_rate, p.random_strength, p.bagging_temperature, p.border_count,
                     held) for t, p, (_, held) in zip(missing, settings, scores)]
            write_table(spark.createDataFrame(rows, RUNG_COLUMNS).coalesce(1), history, mode="append")
            done |= {r.trial: r for r in spark.createDataFrame(rows, RUNG_COLUMNS).collect()}
        order = sorted(going, key=lambda t: (-done[t].avg_valid, t))
        best = order[:len(going) // keep]
        result += [(*done[t], t in best) for t in going]
        going, rung = sorted(best), rung + 1
    return spark.createDataFrame(result, RUNG_COLUMNS + ", promoted boolean")


def successive_halving_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search model settings by successive halving on the training split."""
    train = training_splits(spark, data_dir).where(F.col("split") == "train")
    return successive_halving(spark, train, os.path.join(scratch_path(spark, "halving"), "evaluations"))


def suspect_ratings(rows: DataFrame, params: BoostParams, k: int = N_FOLDS, seed: int = SPLIT_SEED) -> DataFrame:
    """Each observed rating beside the probabilities of a model that never saw it, and the class that they speak for.

    A class is a candidate if its probability reaches its bar, the mean over all rows rated so. ``suggested_code`` is the
    likeliest candidate, null if that is the observed rating or there is none.
    """
    spark = rows.sparkSession
    folds = spark.read.parquet(write_table(stratified_folds(rows, SPEC.key, SPEC.label, k, seed), scratch_path(spark, "folds")))
    models = fit_without(folds, "fold", [{f} for f in range(k)], params, SPEC)
    parts = [predict_proba(model, folds.where(F.col("fold") == f), SPEC, keep=[SPEC.key, SPEC.label])
             for f, model in enumerate(models)]
    scored = spark.read.parquet(write_table(reduce(DataFrame.unionByName, parts).drop("predicted_code"), scratch_path(spark, "unseen")))
    own = scored.groupBy(SPEC.label).agg(F.avg(F.expr(f"probs[{SPEC.label}]")).alias("bar")).collect()
    bars = {r[SPEC.label]: r["bar"] for r in own}
    limits = F.array(*[F.lit(bars.get(c) or float("inf")) for c in range(6)])
    allowed = F.zip_with("probs", limits, lambda p, bar: F.when(p >= bar, p).otherwise(-1.0))
    best = F.when(F.array_max(allowed) >= 0, F.array_position(allowed, F.array_max(allowed)).cast("int") - 1)
    return scored.withColumn("suggested_code", F.nullif(best, F.col(SPEC.label)))


def suspect_condition_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed ratings that are probably wrong; those with a suggestion are stored as a review list."""
    found = suspect_ratings(compact_training_table(spark, data_dir), stored_best_params(spark, data_dir))
    write_table(found.where(F.col("suggested_code").isNotNull()), scratch_path(spark, "review"))
    return found


def stored_features(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Feature rows of all current properties, stored for jobs that learn from some and score others."""
    features = features_frame(spark, data_dir, fill_missing=False)
    return spark.read.parquet(write_table(features, os.path.join(out_dir, "features")))


def fit_and_report(spark: SparkSession, data_dir: str, out_dir: str, return_model: bool = False,
                   features: DataFrame | None = None):
    """Fit with the best stored settings on the training split, save the model with its feature
    list, and write per-split accuracy and balanced accuracy."""
    splits = training_splits(spark, data_dir, os.path.join(out_dir, "prepare"), features)
    model = fit_model(splits.where(F.col("split") == "train"), stored_best_params(spark, data_dir), SPEC)
    model_path = save_model(model, SPEC, os.path.join(out_dir, "model"), spark)
    scored = predict_proba(model, splits, SPEC, keep=["split", "condition_code"])
    parts = []
    for s in ["train", "test"]:
        m = accuracy_metrics(scored.where(F.col("split") == s), "condition_code", "predicted_code")
        parts.append(m.select(F.lit(s).alias("split"), "n_rows", "accuracy", "balanced_accuracy"))
    metrics = parts[0].unionByName(parts[1])
    write_table(metrics, os.path.join(out_dir, "metrics"))
    result = spark.read.parquet(os.path.join(out_dir, "metrics"))
    return (model_path, result, model) if return_model else (model_path, result)


def fit_condition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_report(spark, data_dir, scratch_path(spark, "fit"))[1]


def test_report(scored: DataFrame, curves, thresholds: DataFrame) -> DataFrame:
    """Classification report of scored rows: the raw model's classes, then those after calibration and thresholds."""
    # A class that training rows never show is stored with threshold and F1 0 and must not win by it.
    limits = [r["threshold"] if r["f1"] else float("inf") for r in thresholds.orderBy("class_code").collect()]
    final = cal.apply_thresholds(cal.apply_calibration(scored.drop("predicted_code"), curves), limits)
    raw, last = (classification_report(rows, "condition_code", "predicted_code").select(F.lit(stage).alias("stage"), "*")
                 for stage, rows in (("raw", scored), ("thresholds", final)))
    return raw.unionByName(last)


def calibrate(spark: SparkSession, model_path: str, train: DataFrame, out_dir: str, model=None,
              return_curves: bool = False, test: DataFrame | None = None):
    """Per-class isotonic curves on the model's training probabilities, F1-best thresholds on the
    calibrated ones, and classification reports before and after calibration.  With ``test`` rows,
    a further report has their classes, raw and after calibration and thresholds."""
    model, spec = (model, SPEC) if model is not None else load_model(model_path, spark)
    scored = predict_proba(model, train, spec, keep=["propid", "condition_code"]).withColumnRenamed(
        "condition_code", "true_code").persist()
    pooled = cal.pooled_scores(cal.long_scores(scored)).persist()
    curves = cal.fit_isotonic(pooled)
    cal.save_curves(curves, os.path.join(out_dir, "calibrator"))
    write_table(cal.curve_table(pooled, curves), os.path.join(out_dir, "curves"))
    calibrated = cal.apply_calibration(scored, curves).withColumn("cal_code", cal.predicted_class(F.col("probs")))
    best = cal.best_thresholds(cal.pr_curve(cal.pooled_scores(cal.long_scores(calibrated))))
    codes = spark.range(6).select(F.col("id").cast("int").alias("class_code"))
    best = codes.join(best, "class_code", "left").na.fill(0.0, ["threshold", "f1"])
    write_table(best, os.path.join(out_dir, "thresholds"))
    write_csv(classification_report(scored, "true_code", "predicted_code"), os.path.join(out_dir, "reports"),
              name="report_raw")
    write_csv(classification_report(calibrated, "true_code", "cal_code"), os.path.join(out_dir, "reports"),
              name="report_calibrated")
    scored.unpersist()
    pooled.unpersist()
    result = spark.read.parquet(os.path.join(out_dir, "thresholds"))
    if test is not None:
        write_csv(test_report(predict_proba(model, test, spec, keep=["condition_code"]), curves, result),
                  os.path.join(out_dir, "reports"), name="report_test")
    return (result, curves) if return_curves else result


def calibrate_condition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "calibrate")
    model_path, _ = fit_and_report(spark, data_dir, out)
    splits = read_splits(spark, os.path.join(out, "prepare", "splits"))
    return calibrate(spark, model_path, splits.where(F.col("split") == "train"), out,
                     test=splits.where(F.col("split") == "test"))


def predict_condition_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "predict")
    features = stored_features(spark, data_dir, out)
    model_path, _ = fit_and_report(spark, data_dir, out, features=features)
    model, spec = load_model(model_path, spark)
    return predict_proba(model, fill_categories(features), spec, keep=["propid"])


def evaluate_calibrated_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the test split of a model, calibrator and thresholds that only saw the training split."""
    out = scratch_path(spark, "evaluate")
    model_path, _, model = fit_and_report(spark, data_dir, out, return_model=True)
    splits = read_splits(spark, os.path.join(out, "prepare", "splits"))
    thresholds, curves = calibrate(spark, model_path, splits.where(F.col("split") == "train"), out, model=model,
                                   return_curves=True)
    scored = predict_proba(model, splits.where(F.col("split") == "test"), SPEC, keep=["propid", "condition_code"])
    return test_report(spark.read.parquet(write_table(scored, os.path.join(out, "scored"))), curves, thresholds)


def group_folds(rows: DataFrame, group: str, k: int = N_FOLDS, seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``fold`` so that no group is split and the folds' numbers of groups differ by at most one."""
    groups = rows.select(group).distinct().select(group, F.xxhash64(group).alias("_key"), F.lit(0).alias("_all"))
    return rows.join(stratified_folds(groups, "_key", "_all", k, seed).drop("_key", "_all"), group)


def validate_groups(rows: DataFrame, group: str, params: BoostParams, k: int = N_FOLDS) -> DataFrame:
    """Cross-validation on whole groups: fold, n_groups, n_rows, accuracy and balanced accuracy of unseen groups.

    A fold without rows, or with all of them, cannot be predicted and has NULL measures.
    """
    spark = rows.sparkSession
    folds = spark.read.parquet(write_table(group_folds(rows, group, k), scratch_path(spark, "group-folds")))
    sizes = {r["fold"]: r for r in folds.groupBy("fold").agg(
        F.countDistinct(group).alias("n_groups"), F.count(F.lit(1)).alias("n_rows")).collect()}
    models = fit_without(folds, "fold", [{f} for f in range(k)], params, SPEC) if len(sizes) > 1 else []
    result = []
    for fold in range(k):
        size, measures = sizes.get(fold), (None, None)
        if size and models:
            scored = predict_proba(models[fold], folds.where(F.col("fold") == fold), SPEC, keep=["condition_code"])
            found = accuracy_metrics(scored, "condition_code", "predicted_code").first()
            measures = (found["accuracy"], found["balanced_accuracy"])
        result.append((fold, *(size[1:] if size else (0, 0)), *measures))
    return spark.createDataFrame(result, "fold int, n_groups long, n_rows long, accuracy double, balanced_accuracy double")


def validate_on_unseen_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the model rates properties of counties that it never saw."""
    counties = current_records(spark, data_dir, ["county_fips"]).where(F.col("county_fips").isNotNull())
    rows = compact_training_table(spark, data_dir).join(counties, "propid")
    found = validate_groups(rows, "county_fips", stored_best_params(spark, data_dir))
    return found.withColumnRenamed("n_groups", "n_counties")
