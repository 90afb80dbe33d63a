"""Predict a job's run time, queue wait, failure risk and memory from submission-time features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    zeroifnull,
)

from clustercost.functions.numbers import safe_divide
from clustercost.models.effects import Effect, fit_effects, with_score
from clustercost.operators.running import (
    running_before_current,
    with_running_aggregates,
)
from clustercost.plans.results import JobResult, finish
from clustercost.sources.scratch import materialize

# Features derived from a job's submission. A program is a job name without its run number.
FEATURES = {
    "program": r"regexp_replace(job_name, '[-_.]?(?<![0-9])[0-9]++\\z', '')",
    "width": "floor(log2(num_cores))",
    "has_parents": "depend IS NOT NULL",
}

_WIDTH_EFFECT = Effect("width", ("width", "num_gpus"), 1)
_QUEUE_EFFECT = Effect("queue", ("cluster_name", "queue"), 5)


def _program_effect(shrinkage: float) -> Effect:
    return Effect("program", ("user_name", "program"), shrinkage)


_PROGRAM_SIZE_EFFECT = Effect(
    "program_size", ("cluster_name", "user_name", "program", "num_cores"), 1
)


@dataclass(frozen=True)
class Outcome:
    """A prediction target, defined by SQL expressions over the jobs table.

    ``label`` is the training label, null where unknown, and ``prediction`` converts the model's
    ``score`` back to the original unit. ``known`` selects the jobs whose label was available at
    the cutoff, and ``wanted`` selects those to predict. Both take a ``{cutoff}`` placeholder.
    """

    label: str
    known: str
    wanted: str
    prediction: tuple[str, ...]
    effects: tuple[Effect, ...]
    is_probability: bool = False


_ENDED_BEFORE_CUTOFF = "queued_time < {cutoff} AND end_time < {cutoff}"
_QUEUED_SINCE_CUTOFF = "queued_time >= {cutoff}"

OUTCOMES = {
    "walltime": Outcome(
        label="ln(walltime_secs)",
        known=_ENDED_BEFORE_CUTOFF,
        wanted=_QUEUED_SINCE_CUTOFF,
        prediction=("exp(score) AS predicted_secs",),
        effects=(_QUEUE_EFFECT, _program_effect(0.2), _PROGRAM_SIZE_EFFECT),
    ),
    "wait": Outcome(
        label="IF(queued_time BETWEEN 1 AND start_time, log1p(start_time - queued_time), NULL)",
        known="start_time < {cutoff}",
        wanted=_QUEUED_SINCE_CUTOFF,
        prediction=("expm1(score) AS predicted_wait_secs",),
        effects=(
            Effect("request", ("has_parents", "width", "num_gpus"), 1),
            Effect("queue", ("has_parents", "cluster_name", "queue"), 10),
            Effect("program", ("has_parents", "user_name", "program"), 2),
        ),
    ),
    "failure": Outcome(
        label="CAST(exit_status <> 0 AS double)",
        known=_ENDED_BEFORE_CUTOFF,
        wanted=_QUEUED_SINCE_CUTOFF,
        prediction=("score AS failure_probability",),
        effects=(Effect("user", ("user_name",), 20), _program_effect(3)),
        is_probability=True,
    ),
    "memory": Outcome(
        label="log1p(mem_gb)",
        known="end_time < {cutoff}",
        wanted="mem_gb IS NULL OR end_time >= {cutoff}",
        prediction=("mem_gb IS NULL AS was_missing", "expm1(score) AS predicted_gb"),
        effects=(_WIDTH_EFFECT, _program_effect(0.2), _PROGRAM_SIZE_EFFECT),
    ),
}


def _build_training_examples(
    jobs: DataFrame, outcome: Outcome, cutoff: int
) -> DataFrame:
    training_jobs = jobs.filter(outcome.known.format(cutoff=int(cutoff)))
    return training_jobs.withColumn("label", expr(outcome.label)).filter(
        isnotnull("label")
    )


def _with_features(jobs: DataFrame) -> DataFrame:
    return jobs.withColumns({name: expr(sql) for name, sql in FEATURES.items()})


def train(jobs: DataFrame, outcome: Outcome, cutoff: int, model: str) -> None:
    """Train on data available at ``cutoff`` (epoch seconds) and save to the ``model`` directory."""
    examples = _with_features(_build_training_examples(jobs, outcome, cutoff))
    fit_effects(examples, col("label"), outcome.effects, model)


def score(jobs: DataFrame, outcome: Outcome, model: str) -> DataFrame:
    """Add the stored model's ``score`` to jobs, clipped to the label's valid range."""
    scored = with_score(_with_features(jobs), outcome.effects, model).drop(*FEATURES)
    upper_bound = lit(1.0 if outcome.is_probability else None)
    return scored.withColumn("score", least(greatest("score", lit(0.0)), upper_bound))


def with_prediction(jobs: DataFrame, outcome: Outcome, model: str) -> DataFrame:
    """Add the stored model's prediction to jobs, in the outcome's original unit."""
    return score(jobs, outcome, model).selectExpr(
        "* EXCEPT (score)", *outcome.prediction
    )


def predict(jobs: DataFrame, outcome: Outcome, model: str) -> DataFrame:
    """Return each job's ``id`` with the stored model's prediction."""
    return score(jobs, outcome, model).selectExpr("id", *outcome.prediction)


def run_backtest(
    jobs: DataFrame, outcome: Outcome, cutoff: int, model: str
) -> JobResult:
    """Train up to the cutoff, predict later jobs with the stored model, and report metrics.

    Probabilities are evaluated by ROC AUC. Other outcomes are evaluated by mean absolute error on
    the log scale, alongside a baseline that always predicts the training median.
    """
    train(jobs, outcome, cutoff, model)
    scored = score(
        jobs.filter(outcome.wanted.format(cutoff=int(cutoff))), outcome, model
    )
    scored = scored.selectExpr(
        "id", *outcome.prediction, "score", f"{outcome.label} AS label"
    )
    scored = materialize(scored, "predictions")
    test_set = scored.filter(isnotnull("label"))
    if outcome.is_probability:
        metrics = _area_under_roc(test_set)
    else:
        metrics = _compute_error_metrics(
            test_set, _build_training_examples(jobs, outcome, cutoff)
        )
    return finish("backtest", scored.drop("score", "label"), **metrics.first().asDict())


def _compute_error_metrics(test_set: DataFrame, training_set: DataFrame) -> DataFrame:
    label = col("label")
    median = training_set.agg(percentile_approx("label", 0.5)).scalar()
    return test_set.withColumn("median", median).agg(
        count("*").alias("tested_jobs"),
        avg(F.abs(label - col("score"))).alias("model_error"),
        avg(F.abs(label - col("median"))).alias("baseline_error"),
    )


def _area_under_roc(test_set: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability a failed job outscores a successful one (ties count 0.5)."""
    failed, passed = col("failed"), col("passed")
    counts = test_set.groupBy("score").agg(
        F.sum("label").alias("failed"), F.sum(1 - col("label")).alias("passed")
    )
    score_bucket = floor(col("score") * 1000)
    ranked = with_running_aggregates(
        counts,
        [],
        "score",
        score_bucket,
        passed_below=running_before_current(F.sum, passed),
    )
    u_statistic = F.sum(failed * (zeroifnull("passed_below") + passed / 2))
    return ranked.agg(
        zeroifnull(F.sum(failed + passed)).cast("bigint").alias("tested_jobs"),
        safe_divide(u_statistic, F.sum(failed) * F.sum(passed)).alias("area_under_roc"),
    )
