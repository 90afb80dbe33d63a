"""Quote what a job will cost in the cloud before it runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clustercost.functions.usage import rounded_hours
from clustercost.models.outcomes import OUTCOMES, with_prediction
from clustercost.operators.matching import estimate_costs


def quote_job_costs(
    jobs: DataFrame, offers: DataFrame, walltime_model_dir: str, memory_model_dir: str
) -> DataFrame:
    """Estimate each job's cost from the run time and memory predicted by the stored models.

    Instance type and cost are null for jobs with no matching offer.
    """
    predictions = (
        jobs.transform(with_prediction, OUTCOMES["walltime"], walltime_model_dir)
        .transform(with_prediction, OUTCOMES["memory"], memory_model_dir)
        .withColumn("walltime_hrs", rounded_hours(col("predicted_secs")))
        .withColumn("mem_gb", F.round("predicted_gb").try_cast("bigint"))
    )
    return estimate_costs(predictions, offers, keep_unmatched=True).select(
        "id",
        "cluster_name",
        col("walltime_hrs").alias("expected_hours"),
        col("mem_gb").alias("expected_gb"),
        "instancetype",
        col("job_cost").cast("double").alias("quoted_cost"),
    )
