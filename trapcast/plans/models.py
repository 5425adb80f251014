"""Model jobs: the three presets' training, evaluation and scoring, and fixed-score checks.

Feature tables are written once and read back before any fit, so each optimiser pass and each
fold reads durable files instead of replaying the enrichment. Folds and splits are filters on
that table; statistics are fitted on the training rows of each fold only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.config import (
    BOOSTING_SEED,
    FOLD_PARALLELISM,
    HOLDOUT_FRACTION,
    LAGGED,
    LAGGED_OFFSETS,
    SAME_DAY,
    SHUFFLE_SEED,
    SPECIES_BIT_COLUMNS,
    TRAIN_FRACTION,
)
from trapcast.functions.dates import iso_year
from trapcast.functions.scoring import fixed_score
from trapcast.functions.species import known_species, species_bit_columns
from trapcast.operators import features as fx
from trapcast.operators.enrich import ReadingsAround, offset_columns
from trapcast.operators.folds import Training, fit_trainings, gathered_stats
from trapcast.operators.metrics import error_count as count_errors
from trapcast.operators.metrics import roc_auc as exact_auc
from trapcast.operators.metrics import roc_auc_approx as approx_auc
from trapcast.operators.models import LogisticFit, fit_boosted_trees as gbt_fit, fit_logistic as lr_fit
from trapcast.operators.network import fit_mlp as mlp_fit
from trapcast.operators.ordering import split_first
from trapcast.operators.published import publish, published
from trapcast.operators.saved import SavedModel, load_models, save_models, season_probability, season_total
from trapcast.operators.sinks import capitalized_boolean, read_keyed_csv, write_keyed_csv
from trapcast.plans import centered as cen
from trapcast.plans import enrichment
from trapcast.session import materialize, new_run_id, run_folder, write_table
from trapcast.sources import tables

SAME_DAY_FEATURES = ["num_mosquitos", *SPECIES_BIT_COLUMNS, *SAME_DAY.measures]
LAGGED_FEATURES = ["latitude", "longitude", *offset_columns(LAGGED.measures, LAGGED_OFFSETS), *SPECIES_BIT_COLUMNS]
# Equal in all rows of one station and date, and the others.
LAGGED_WEATHER = offset_columns(LAGGED.measures, LAGGED_OFFSETS)
LAGGED_OWN = [f for f in LAGGED_FEATURES if f not in LAGGED_WEATHER]
LABEL = "virus_present"
SCORE_HEADER = ["Id", "WnvPresent"]
C_SAME_DAY, C_LAGGED, C_CENTERED = 100.0, 10.0, 0.1


# ---------------------------------------------------------------------------------------------
# Shared pieces


def _same_day_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialize(spark, enrichment.catches_enrich_same_day(spark, base_dir), "work/same_day_examples")


def _auc_value(df: DataFrame, score: str = "score") -> float | None:
    return exact_auc(df, score, LABEL).first()["auc"]


def _save_fit(spark: SparkSession, name: str, fit: LogisticFit, stats: fx.ColumnStats, run: str) -> None:
    write_table(fit.to_frame(spark), run_folder(spark, f"{name}_coefficients", run))
    write_table(stats.to_frame(spark), run_folder(spark, f"{name}_statistics", run))


def _save_training(spark: SparkSession, name: str, training: Training | None, run: str) -> None:
    if training and training.fit:
        _save_fit(spark, name, training.fit, training.stats, run)


def _saved(training: Training) -> SavedModel:
    return SavedModel.of(training.fit, training.stats) if training.fit else SavedModel(training.stats.n_rows)


def _fit_scaled(train: DataFrame, features: list[str], c: float, scale: bool,
                weight: str | None = None) -> tuple[LogisticFit, fx.ColumnStats, list[str]]:
    """Fit statistics on ``train``, fill (and scale), then fit the penalised logistic model."""
    stats = fx.fit_stats(train, features)
    used = stats.present()
    prepared = fx.impute_standardize(train, stats, features) if scale else fx.impute(train, stats, features)
    fit = lr_fit(prepared, used, LABEL, c, weight=weight)
    return fit, stats, used


def _apply(df: DataFrame, fit: LogisticFit, stats: fx.ColumnStats, features: list[str], scale: bool,
           out: str = "score") -> DataFrame:
    prepared = fx.impute_standardize(df, stats, features) if scale else fx.impute(df, stats, features)
    return prepared.withColumn(out, fit.probability())


def in_parallel(fn, items: list, max_parallel: int = FOLD_PARALLELISM) -> list:
    """``[fn(x) for x in items]`` with up to ``max_parallel`` calls at once, in item order.

    Each fold's fit is a chain of small Spark jobs; submitting the folds from separate driver
    threads lets the scheduler run their jobs side by side, the way MLlib's tuning estimators fit
    parameter settings in parallel.
    """
    if len(items) <= 1 or max_parallel <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(items))) as pool:
        return list(pool.map(fn, items))


def _result(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------------------------
# Same-day preset


def same_day_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 80/20 split, training-mean imputation, C = 100, training and holdout AUC.

    The coefficients and imputation means are written for scoring.
    """
    ex = _same_day_examples(spark, base_dir)
    split = materialize(spark, split_first(ex, SHUFFLE_SEED, ["sample_id"], TRAIN_FRACTION, "in_train"),
                        "work/same_day_split")
    train, hold = split.where("in_train"), split.where("not in_train")
    fit, stats, _ = _fit_scaled(train, SAME_DAY_FEATURES, C_SAME_DAY, scale=False)
    _save_fit(spark, "same_day_model", fit, stats, new_run_id())
    train_auc = _auc_value(_apply(train, fit, stats, SAME_DAY_FEATURES, False))
    hold_auc = _auc_value(_apply(hold, fit, stats, SAME_DAY_FEATURES, False))
    return _result(spark, [(train.count(), hold.count(), train_auc, hold_auc)],
                   "n_train bigint, n_holdout bigint, train_auc double, holdout_auc double")


def _all_rows_fit(spark: SparkSession, base_dir: str, c: float, weighted: bool) -> DataFrame:
    ex = _same_day_examples(spark, base_dir)
    if weighted:
        ex = ex.withColumn("_weight", F.ceil(F.col("num_mosquitos") / F.lit(10.0)).cast("double"))
    fit, stats, _ = _fit_scaled(ex, SAME_DAY_FEATURES, c, scale=False, weight="_weight" if weighted else None)
    return fit.to_frame(spark)


def fit_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the same-day model (C = 100, penalised intercept) fitted on all rows."""
    return _all_rows_fit(spark, base_dir, C_SAME_DAY, weighted=False)


def fit_logistic_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-day coefficients with each row weighted by its pool size in started tens (C = 10)."""
    return _all_rows_fit(spark, base_dir, C_LAGGED, weighted=True)


def column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present count, mean and population std of each same-day feature over the joined rows."""
    ex = enrichment.catches_enrich_same_day(spark, base_dir)
    return fx.stats_frame(spark, fx.fit_stats(ex, SAME_DAY_FEATURES))


def impute_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-day weather features with nulls replaced by their mean over the joined rows."""
    ex = _same_day_examples(spark, base_dir)
    measures = list(SAME_DAY.measures)
    stats = fx.fit_stats(ex, measures)
    return fx.impute(ex.select("sample_id", *measures), stats, measures)


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catch's 12 same-day features as one ordered array, with its label as a double."""
    ex = enrichment.catches_enrich_same_day(spark, base_dir)
    return ex.select("sample_id", F.col(LABEL).cast("double").alias("label"),
                     F.array(*[F.col(c).cast("double") for c in SAME_DAY_FEATURES]).alias("features"))


def _leave_one_year_out(ex: DataFrame, features: list[str], cs: list[float], refit: bool = False, shared: tuple[str, ...] = (),
                        gathered: str | None = None) -> tuple[list[tuple], Training | None]:
    """Rows ``(c, year, n_rows, auc)`` of logistic fits on all other years, and a fit on all rows if asked for.

    ``auc`` is null when the year, or the rest, holds a single class. All fits share their passes over ``ex``.
    """

    def trainings(years: list[int]) -> list[tuple[list[int], float]]:
        return [([x for x in years if x != y], c) for c in cs for y in years] + [(years, cs[0])] * refit

    found, counts, aucs = fit_trainings(ex, features, LABEL, "_year", trainings, shared=shared, gathered=gathered)
    years = sorted(counts)
    rows = [(float(c), y, counts[y], aucs.get((i * len(years) + k, y))) for i, c in enumerate(cs) for k, y in enumerate(years)]
    return rows, found[-1] if refit and found else None


def _same_day_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = enrichment.catches_enrich_same_day(spark, base_dir, "sample_date")
    return materialize(spark, rows.withColumn("_year", F.year("sample_date")), "work/same_day_examples_dated")


def leave_one_group_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-day features, C = 0.1, training-fold mean and z-score; AUC of each held-out year."""
    rows, full = _leave_one_year_out(_same_day_by_year(spark, base_dir), SAME_DAY_FEATURES, [C_CENTERED], refit=True)
    _save_training(spark, "leave_one_year_out_model", full, new_run_id())
    return _result(spark, [r[1:] for r in rows], "year int, n_rows bigint, auc double")


def regularization_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leave-one-year-out AUC of the same-day model for C = 0.1, 10 and 100."""
    rows, _ = _leave_one_year_out(_same_day_by_year(spark, base_dir), SAME_DAY_FEATURES, [C_CENTERED, C_LAGGED, C_SAME_DAY])
    return _result(spark, rows, "c double, year int, n_rows bigint, auc double")


# ---------------------------------------------------------------------------------------------
# Lagged preset


def impute_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill-and-scale statistics of the 57 lagged features over all labelled catch rows."""
    ex = enrichment.catches_enrich_lagged(spark, base_dir)
    return fx.fit_stats(ex, LAGGED_FEATURES).to_frame(spark, std="filled")


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lagged clean readings z-scored with population statistics; the statistics are written."""
    from trapcast.plans.readings import clean

    r = materialize(spark, clean(spark, base_dir, LAGGED).readings, "work/readings_lagged")
    measures = list(LAGGED.measures)
    stats = fx.fit_stats(r, measures)
    write_table(fx.stats_frame(spark, stats), run_folder(spark, "readings_lagged_statistics"))
    z = fx.standardize(r.select("station_id", "reading_date", *measures), stats, measures)
    value = lambda m: F.col(m) if m in z.columns else F.lit(None).cast("double")
    return z.select("station_id", "reading_date", *[value(m).alias(f"z_{m}") for m in measures])


def _lagged_samples(samples: DataFrame, *columns: str) -> DataFrame:
    """``columns``, place and date of catches or requests, and the features that are their own."""
    return known_species(samples).select(*columns, "latitude", "longitude", "sample_date", *species_bit_columns("species"))


def _lagged_catches(spark: SparkSession, base_dir: str, catches: DataFrame, wide: ReadingsAround, *by: str) -> DataFrame:
    """The lagged features of ``catches`` by station, date and ``by``, written once: ``rows`` has each catch's own ones and its label."""
    row = F.array(*(F.col(c).cast("double") for c in (*LAGGED_OWN, LABEL)))
    return materialize(spark, enrichment.gathered_by_station_day(spark, base_dir, catches, wide, row, *by), "work/lagged_examples")


def _lagged_requests(spark: SparkSession, base_dir: str, wide: ReadingsAround, total: Column) -> DataFrame:
    """Every request with its own lagged features; ``readings`` is the ``total`` of its weather, taken once for a station and date."""
    requests = _lagged_samples(tables.score_requests(spark, base_dir), "id")
    days = enrichment.gathered_by_station_day(spark, base_dir, requests, wide, F.struct("id", *LAGGED_OWN))
    weighed = days.select("station_id", "sample_date", total.alias("readings"), "rows")
    return weighed.select("station_id", "sample_date", "readings", F.inline("rows"))


def _lagged_fits(spark: SparkSession, base_dir: str, wide: ReadingsAround, train_auc: bool) -> tuple[Training, dict[int, int], dict[tuple[int, int], float | None]]:
    """The lagged model on all rows, and sizes and AUCs of a seeded two thirds (0) and the rest (1), by a fit on the first."""
    catches = _lagged_samples(tables.trap_catches(spark, base_dir), "sample_id", LABEL)
    split = split_first(catches, SHUFFLE_SEED, ["sample_id"], HOLDOUT_FRACTION, "held_out", round_up=True)
    ex = _lagged_catches(spark, base_dir, split, wide, "held_out")
    found, counts, aucs = fit_trainings(ex, LAGGED_FEATURES, LABEL, "held_out", lambda sides: [([0], C_LAGGED), (sides, C_LAGGED)],
                                        judged=lambda groups, side: groups == {0} and (side == 1 or train_auc),
                                        shared=LAGGED_WEATHER, gathered="rows")
    return found[1], counts, aucs


def holdout_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded two-thirds fit of the lagged model (C = 10), holdout AUC, then a refit on all rows."""
    full, counts, aucs = _lagged_fits(spark, base_dir, enrichment.lagged_readings(spark, base_dir), train_auc=True)
    _save_training(spark, "lagged_model", full, new_run_id())
    return _result(spark, [(counts.get(0, 0), counts.get(1, 0), aucs.get((0, 1)), aucs.get((0, 0)))],
                   "n_train bigint, n_holdout bigint, holdout_auc double, train_auc double")


def lagged_model_and_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout AUC, refit on all labelled rows, then a score and a decision for every request.

    Writes the holdout report, the model, a score file and a decision file (header
    ``Id,WnvPresent``, rows in id order); the decision is true when the score is below 0.5. All are
    published together.
    """
    run, wide = new_run_id(), enrichment.lagged_readings(spark, base_dir)
    full, counts, aucs = _lagged_fits(spark, base_dir, wide, train_auc=False)
    write_table(_result(spark, [(counts.get(1, 0), aucs.get((0, 1)))], "n_holdout bigint, holdout_auc double"),
                run_folder(spark, "lagged_model_holdout", run))
    _save_training(spark, "lagged_model", full, run)
    model = _saved(full)
    scored = _lagged_requests(spark, base_dir, wide, model.total(LAGGED_WEATHER)).select(
        "id", model.probability(F.col("readings"), LAGGED_OWN).alias("score")).withColumn("decision", F.col("score") < 0.5)
    table = write_table(scored, run_folder(spark, "lagged_scores_table", run))
    write_keyed_csv(table, run_folder(spark, "lagged_scores", run), SCORE_HEADER, [F.col("id"), F.col("score")], "id")
    write_keyed_csv(table, run_folder(spark, "lagged_decisions", run), SCORE_HEADER,
                    [F.col("id"), capitalized_boolean(F.col("decision"))], "id")
    publish(spark, {name: run_folder(spark, name, run) for name in (
        "lagged_scores", "lagged_decisions", "lagged_scores_table", "lagged_model_holdout", "lagged_model_coefficients", "lagged_model_statistics")})
    return table


def scores_by_station_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score and number of requests for each station and ISO week, by the model of all catches."""
    wide = enrichment.lagged_readings(spark, base_dir)
    ex = _lagged_catches(spark, base_dir, _lagged_samples(tables.trap_catches(spark, base_dir), LABEL), wide).withColumn("_all", F.lit(0))
    found, _, _ = fit_trainings(ex, LAGGED_FEATURES, LABEL, "_all", lambda every: [(every, C_LAGGED)], judged=lambda groups, g: False,
                                shared=LAGGED_WEATHER, gathered="rows", one_class=True)
    model = _saved(found[0])
    requests = _lagged_requests(spark, base_dir, wide, model.total(LAGGED_WEATHER)).where("station_id is not null")
    return requests.withColumn("score", model.probability(F.col("readings"), LAGGED_OWN)).groupBy(
        "station_id", iso_year(F.col("sample_date")).cast("int").alias("iso_year"), F.weekofyear("sample_date").alias("iso_week")
    ).agg(F.count(F.lit(1)).alias("n_requests"), F.avg("score").alias("mean_score"))


def train_seasons(spark: SparkSession, base_dir: str, path: str, wide: ReadingsAround | None = None) -> DataFrame:
    """Save the lagged model of each year with requests, fitted on the catches of earlier years, at ``path``."""
    wide = wide or enrichment.lagged_readings(spark, base_dir)
    catches = _lagged_samples(tables.trap_catches(spark, base_dir), LABEL)
    ex = _lagged_catches(spark, base_dir, catches, wide).withColumn("_year", F.year("sample_date"))
    seasons = [r[0] for r in tables.score_requests(spark, base_dir).select(F.year("sample_date")).distinct().collect()]
    found, _, _ = fit_trainings(ex, LAGGED_FEATURES, LABEL, "_year", judged=lambda groups, year: False, shared=LAGGED_WEATHER, gathered="rows",
                                trainings=lambda years: [([y for y in years if y < season], C_LAGGED) for season in seasons])
    return save_models(spark, {season: _saved(t) for season, t in zip(seasons, found)}, path)


def score_seasons(spark: SparkSession, base_dir: str, path: str, wide: ReadingsAround | None = None) -> DataFrame:
    """Score every request with the model that ``train_seasons`` saved for its year; reads no catches."""
    models, year = load_models(spark, path), F.year("sample_date")
    requests = _lagged_requests(spark, base_dir, wide or enrichment.lagged_readings(spark, base_dir), season_total(models, year, LAGGED_WEATHER))
    n_train = F.coalesce(*(F.when(year == season, F.lit(m.n_train)) for season, m in models.items()), F.lit(None))
    return requests.select("id", n_train.cast("bigint").alias("n_train"), season_probability(models, year, F.col("readings"), LAGGED_OWN).alias("score"))


def season_ahead_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's score by a model trained before its season, without one where a class was missing."""
    path, wide = run_folder(spark, "season_models"), enrichment.lagged_readings(spark, base_dir)
    train_seasons(spark, base_dir, path, wide)
    return score_seasons(spark, base_dir, path, wide)


def fit_mlp(spark: SparkSession, base_dir: str, hidden: tuple[int, ...] = (256, 256), passes: int = 32) -> DataFrame:
    """Two hidden layers of 256 on the lagged features, 10 percent seeded validation rows."""
    catches = _lagged_samples(tables.trap_catches(spark, base_dir), "sample_id", LABEL)
    split = split_first(catches, SHUFFLE_SEED + 1, ["sample_id"], 0.1, "valid", round_up=True)
    ex = _lagged_catches(spark, base_dir, split, enrichment.lagged_readings(spark, base_dir), "valid")
    _, counts, auc = mlp_fit(ex, LAGGED_FEATURES, LABEL, "valid", hidden, passes, SHUFFLE_SEED, shared=LAGGED_WEATHER, gathered="rows")
    return _result(spark, [(counts.get(0, 0), counts.get(1, 0), auc)], "n_train bigint, n_valid bigint, valid_auc double")


# ---------------------------------------------------------------------------------------------
# Centered preset


def centered_feature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present values, mean and spread after filling of each centered feature, written for scoring."""
    codes = cen.saved_dictionaries(spark, tables.trap_catches(spark, base_dir))
    ex = cen.gathered_catches(spark, base_dir, codes, cen.centered_readings(spark, base_dir))
    stats = gathered_stats(ex, cen.CENTERED_FEATURES, LABEL, cen.STATION_DAY_FEATURES, "rows")
    return write_table(stats.to_frame(spark), run_folder(spark, "centered_statistics"))


def centered_model_and_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leave-one-year-out AUC of the centered model (C = 0.1), refit, and a score file.

    Writes the dictionaries, the fitted statistics and coefficients, and the score file with
    header ``Id,WnvPresent`` in id order.
    """
    run = new_run_id()
    codes = cen.saved_dictionaries(spark, tables.trap_catches(spark, base_dir), run=run)
    wide = cen.centered_readings(spark, base_dir)
    ex = cen.gathered_catches(spark, base_dir, codes, wide)
    rows, full = _leave_one_year_out(ex, cen.CENTERED_FEATURES, [C_CENTERED], refit=True, shared=cen.STATION_DAY_FEATURES, gathered="rows")
    _save_training(spark, "centered_model", full, run)
    table = write_table(cen.scored_requests(spark, base_dir, codes, wide, _saved(full)), run_folder(spark, "centered_scores_table", run))
    write_keyed_csv(table, run_folder(spark, "centered_scores", run), SCORE_HEADER, [F.col("id"), F.col("score")], "id")
    publish(spark, {name: run_folder(spark, name, run) for name in (
        "centered_scores", "centered_scores_table", "centered_model_coefficients", "centered_model_statistics")})
    return _result(spark, [r[1:] for r in rows], "year int, n_rows bigint, auc double")


def train_centered(spark: SparkSession, base_dir: str) -> None:
    """Fit the centered model (C = 0.1) on all catches, and publish it with its dictionaries."""
    run = new_run_id()
    codes = cen.saved_dictionaries(spark, tables.trap_catches(spark, base_dir), run=run)
    ex = cen.gathered_catches(spark, base_dir, codes, cen.centered_readings(spark, base_dir))
    found, _, _ = fit_trainings(ex, cen.CENTERED_FEATURES, LABEL, "_year", lambda years: [(years, C_CENTERED)],
                                judged=lambda groups, year: False, shared=cen.STATION_DAY_FEATURES, gathered="rows")
    save_models(spark, {None: _saved(found[0])}, run_folder(spark, "centered_model", run))
    publish(spark, {name: run_folder(spark, name, run) for name in ("centered_model", "centered_dictionaries")})


def score_centered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every request with the published centered model, and publish the score file; reads no catches."""
    run = new_run_id()
    model = load_models(spark, published(spark, "centered_model"))[None]
    codes = cen.Dictionaries.load(spark, published(spark, "centered_dictionaries"))
    scored = cen.scored_requests(spark, base_dir, codes, cen.centered_readings(spark, base_dir), model)
    table = write_table(scored, run_folder(spark, "centered_scores_table", run))
    write_keyed_csv(table, run_folder(spark, "centered_scores", run), SCORE_HEADER, [F.col("id"), F.col("score")], "id")
    publish(spark, {name: run_folder(spark, name, run) for name in ("centered_scores", "centered_scores_table")})
    return table


def centered_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's score by the centered model, which is saved first and then loaded for scoring."""
    train_centered(spark, base_dir)
    return score_centered(spark, base_dir)


def leave_one_group_out_centered(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC of the centered model (C = 0.1) for each held-out year, without a refit or scores."""
    ex = cen.catches_enrich_centered(spark, base_dir).withColumn("_year", F.col("year"))
    rows, _ = _leave_one_year_out(ex, cen.CENTERED_FEATURES, [C_CENTERED], shared=cen.STATION_DAY_FEATURES)
    return _result(spark, [r[1:] for r in rows], "year int, n_rows bigint, auc double")


def _boosted(spark: SparkSession, base_dir: str, trees: int, depth: int, subset: int) -> DataFrame:
    t = cen.centered_tables(spark, base_dir, with_requests=False)
    ex = t.catches.withColumn("_year", F.col("year"))
    years = [r[0] for r in ex.select("_year").distinct().orderBy("_year").collect()]
    def fold(y):
        train, test = ex.where(F.col("_year") != y), ex.where(F.col("_year") == y)
        if train.isEmpty():
            return None
        stats = fx.fit_stats(train, cen.CENTERED_FEATURES)
        used = stats.present()
        model = gbt_fit(fx.impute(train, stats, cen.CENTERED_FEATURES), used, LABEL, trees, depth, 0.0035,
                        subset, BOOSTING_SEED)
        return model.score(fx.impute(test, stats, cen.CENTERED_FEATURES)).select("_year", "score", LABEL)

    scored = [s for s in in_parallel(fold, years) if s is not None]
    counts = {r["_year"]: r["n"] for r in ex.groupBy("_year").agg(F.count(F.lit(1)).alias("n")).collect()}
    aucs = {}
    if scored:
        union = reduce(DataFrame.unionByName, scored)
        aucs = {r["_year"]: r["auc"] for r in exact_auc(union, "score", LABEL, by=["_year"]).collect()}
    return _result(spark, [(int(y), int(counts[y]), aucs.get(y)) for y in years], "year int, n_rows bigint, auc double")


def fit_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """10 trees of depth 2, rate 0.0035, 2 features per split; AUC per held-out year."""
    return _boosted(spark, base_dir, trees=10, depth=2, subset=2)


# ---------------------------------------------------------------------------------------------
# The fixed score: checks of sinks, decisions and metrics without a fitted model


def _catch_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    c = tables.trap_catches(spark, base_dir)
    return c.withColumn("score", fixed_score("species", "num_mosquitos", "sample_date"))


def _request_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    r = tables.score_requests(spark, base_dir)
    return r.withColumn("score", fixed_score("species", F.lit(1), "sample_date"))


def score_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fixed score of each distinct catch record."""
    return _catch_scores(spark, base_dir).dropDuplicates(["sample_id"]).select("sample_id", "score")


def threshold_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's fixed score with both decisions at 0.5 (above, and below as filed)."""
    s = _request_scores(spark, base_dir)
    return s.select("id", "score", (F.col("score") > 0.5).alias("above"), (F.col("score") < 0.5).alias("below"))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact AUC of the fixed score over all catch rows."""
    return exact_auc(_catch_scores(spark, base_dir), "score", LABEL)


def auc_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact AUC of the fixed score per sample year."""
    s = _catch_scores(spark, base_dir).withColumn("year", F.year("sample_date"))
    return exact_auc(s, "score", LABEL, by=["year"]).select(
        F.col("year").cast("int").alias("year"), "n_pos", "n_neg", "auc")


def roc_auc_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC of the fixed score within 0.005 absolute, from binned scores."""
    return approx_auc(_catch_scores(spark, base_dir), "score", LABEL, max_error=0.005)


def error_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catch rows whose fixed-score decision (score > 0.5) differs from the label."""
    return count_errors(_catch_scores(spark, base_dir), F.col("score") > 0.5, LABEL)


def _published_csv(scored: DataFrame, name: str, value: Column, kind: str) -> DataFrame:
    """``scored`` written as ``Id,WnvPresent`` in id order, published as ``name`` and read back from there."""
    spark = scored.sparkSession
    publish(spark, {name: write_keyed_csv(scored, run_folder(spark, name), SCORE_HEADER, [F.col("id"), value], "id")})
    return read_keyed_csv(spark.read, published(spark, name), SCORE_HEADER, ["bigint", kind])


def sink_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the fixed score of every request as ``Id,WnvPresent`` in id order; read it back."""
    return _published_csv(_request_scores(spark, base_dir), "fixed_scores", F.col("score"), "double")


def sink_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write True (score below 0.5) or False per request in id order; read the text back."""
    return _published_csv(_request_scores(spark, base_dir), "fixed_decisions", capitalized_boolean(F.col("score") < 0.5), "string")
