"""Reconcile a cost estimate against its source log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, regexp_replace

from clustercost.functions.attributes import NODE_REQUEST_KEY, get_attribute
from clustercost.functions.numbers import sum_or_zero
from clustercost.operators import records
from clustercost.operators.matching import estimate_costs
from clustercost.operators.normalize import parse_jobs

# Classifies the first occurrence of an end record. The first matching branch takes precedence.
_OUTCOME_SQL = """CASE
    WHEN num_cpus IS NULL OR mem_gb IS NULL THEN 'unknown_needs'
    WHEN spotprice IS NULL THEN 'no_offer'
    WHEN job_cost IS NULL THEN 'unknown_usage'
    WHEN spotprice = 0 THEN 'unquoted'
    ELSE 'priced'
END"""


def reconcile_log_estimate(raw: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the end record count and total estimated cost for each cluster and outcome.

    ``resent`` lines are duplicates whose cost is double-billed. Every other outcome except
    ``priced`` is usage that is missing from the estimate.
    """
    priced = estimate_costs(
        records.with_digest(parse_jobs(raw)), offers, keep_unmatched=True
    )
    grouped = priced.groupBy(
        *records.RECORD_DEDUP_KEY, expr(_OUTCOME_SQL).alias("own"), "job_cost"
    )
    unpivot_expr = "stack(2, own, 1L, 'resent', count - 1) AS (outcome, records)"
    return (
        grouped.count()
        .selectExpr("cluster_name", "job_cost", unpivot_expr)
        .filter("records > 0")
        .groupBy("cluster_name", "outcome")
        .agg(
            F.sum("records").alias("records"),
            sum_or_zero(col("records") * col("job_cost"))
            .cast("double")
            .alias("total_cost"),
        )
    )


def request_forms(raw: DataFrame) -> DataFrame:
    """Summarize the node request formats in use, such as ``N:ppn=N:ib``, and how each is parsed.

    Requests are parsed by position. A format is sized incorrectly if it has ``without_cpus``
    records, or if its ``read_as_gpu`` and ``naming_gpus`` counts differ.
    """
    request = regexp_replace(get_attribute(NODE_REQUEST_KEY), r"\A[^=]*=", "")
    return (
        records.with_node_request(records.finished_jobs(raw, keys=()))
        .withColumn("request", request)
        .groupBy("cluster_name", "request", "num_cpus", "num_gpus")
        .count()
        .groupBy(regexp_replace("request", "[0-9]+", "N").alias("form"))
        .agg(
            F.sum("count").alias("records"),
            count_distinct("cluster_name").alias("clusters"),
            F.min("request").alias("example"),
            expr("sum(IF(num_cpus IS NULL, count, 0))").alias("without_cpus"),
            expr("sum(IF(num_gpus > 0, count, 0))").alias("read_as_gpu"),
            expr("sum(IF(contains(request, 'gpus='), count, 0))").alias("naming_gpus"),
        )
    )
