"""An additive model of group effects, fitted and applied with aggregations and joins.

Users rerun the same programs, so group membership is the best predictor for a job. Effects are
fitted sequentially, from coarse groups to fine ones. Each is the mean residual after the previous
effects, shrunk towards 0 for groups with few jobs. Unseen groups contribute 0, so their jobs fall
back to the coarser groups. The model is stored as small Parquet tables that an analyst can inspect,
and training is deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, struct, zeroifnull

from clustercost.operators.joins import join_null_safe
from clustercost.operators.lookups import is_broadcastable, join_salted
from clustercost.sources.editions import latest_version_path, new_edition
from clustercost.sources.scratch import materialize


@dataclass(frozen=True)
class Effect:
    """A group effect. For a group of n jobs, the mean is weighted by ``n / (n + shrinkage)``."""

    name: str
    features: tuple[str, ...]
    shrinkage: float


_OVERALL_EFFECT = Effect("overall", (), 0)


def fit_effects(
    examples: DataFrame, label: Column, effects: Sequence[Effect], model_dir: str
) -> None:
    """Fit the effects to ``label`` in one pass over the examples and save them to ``model_dir``."""
    effects = (_OVERALL_EFFECT, *effects)
    features = sorted({feature for effect in effects for feature in effect.features})
    groups = examples.groupBy(*features)
    groups = groups.agg(count("*").alias("jobs"), F.sum(label).alias("unexplained"))
    groups = materialize(groups, "examples")
    with new_edition(examples.sparkSession, model_dir) as version_path:
        for effect in effects:
            shrunk_mean = F.sum("unexplained") / (F.sum("jobs") + effect.shrinkage)
            effect_table = groups.groupBy(*effect.features).agg(
                shrunk_mean.alias("effect")
            )
            effect_table.write.parquet(f"{version_path}/{effect.name}")
            residual = col("unexplained") - col("jobs") * col("effect")
            joined = _join_effect(groups, effect, version_path, struct(*features))
            groups = joined.withColumn("unexplained", residual).drop("effect")


def with_score(df: DataFrame, effects: Sequence[Effect], model_dir: str) -> DataFrame:
    """Add ``score``, the label predicted by the latest model version in ``model_dir``."""
    version_path = latest_version_path(df.sparkSession, model_dir)
    scored = df.withColumn("score", lit(0.0))
    for effect in (_OVERALL_EFFECT, *effects):
        updated_score = col("score") + zeroifnull("effect")
        joined = _join_effect(scored, effect, version_path, col("id"))
        scored = joined.withColumn("score", updated_score).drop("effect")
    return scored


def _join_effect(
    df: DataFrame, effect: Effect, version_path: str, unique_id: Column
) -> DataFrame:
    schema = df.select(*effect.features, lit(0.0).alias("effect")).schema
    effect_path = f"{version_path}/{effect.name}"
    effect_table = df.sparkSession.read.schema(schema).parquet(effect_path)
    if not effect.features:
        return df.withColumn("effect", effect_table.scalar())
    if is_broadcastable(df.sparkSession, effect_path):
        return join_null_safe(df, broadcast(effect_table), effect.features, "left")
    # A struct join key is null-safe, because null fields compare as equal.
    join_key = struct(*effect.features).alias("_group")
    keyed_df = df.select("*", join_key)
    keyed_effects = effect_table.select(join_key, "effect")
    return join_salted(keyed_df, keyed_effects, ["_group"], unique_id, how="left").drop(
        "_group"
    )
