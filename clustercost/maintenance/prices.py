"""Apply price updates to the stored price sheets and cost estimate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, equal_null, isnotnull, isnull, when

from clustercost.functions.money import cast_decimals_to_double, sheet_price
from clustercost.operators.joins import compare_by_key
from clustercost.operators.matching import estimate_costs
from clustercost.operators.repeats import earliest_per_key
from clustercost.sources.editions import new_edition
from clustercost.sources.keyed_table import KeyedTable
from clustercost.sources.prices import read_price_sheets, write_price_sheets
from clustercost.sources.scratch import materialize

_OFFER_KEY = ["region_code", "instancetype"]


def refresh_price_sheets(
    fresh_offers: DataFrame,
    sheets_path: str,
    change_log_path: str,
    regions: Sequence[str],
) -> DataFrame:
    """Update the regions' price sheets from fresh offers and return each offer's change status.

    Only changed sheets get a new version. Added, dropped and changed offers are written to a new
    version of the change log. Offers are deduplicated by key, keeping the lowest ``offer_id``.
    """
    spark = fresh_offers.sparkSession
    old_offers, new_offers = (
        earliest_per_key(
            offers.filter(col("region_code").isin(*regions)), _OFFER_KEY, ["offer_id"]
        )
        for offers in (read_price_sheets(spark, sheets_path), fresh_offers)
    )
    old_values, new_values = (
        array(
            *(col(f"{side}.{name}") for name in ("vcpu", "memory", "gpu")),
            *(sheet_price(f"{side}.{name}") for name in ("spotprice", "ondemandprice")),
        )
        for side in ("old", "new")
    )
    change_kind = (
        when(isnull("old"), "added")
        .when(isnull("new"), "dropped")
        .when(old_values == new_values, "same")
        .otherwise("changed")
    )
    compared = compare_by_key(old_offers, new_offers, _OFFER_KEY).withColumn(
        "change_kind", change_kind
    )
    compared = materialize(compared, "offers")
    price_cols = (
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in ("spotprice", "ondemandprice")
        for side in ("old", "new")
    )
    offer_statuses = compared.select(*_OFFER_KEY, "change_kind", *price_cols)
    changes = offer_statuses.filter("change_kind <> 'same'")
    changed_regions = [
        row.region_code for row in changes.select("region_code").distinct().collect()
    ]
    if changed_regions:
        # Write the log first: a failure between the writes may duplicate entries but won't lose any.
        with new_edition(spark, change_log_path) as path:
            changes.write.parquet(path)
        current_offers = compared.filter(isnotnull("new")).select(*_OFFER_KEY, "new.*")
        write_price_sheets(current_offers, sheets_path, changed_regions)
    return offer_statuses


def reprice_estimate(
    jobs: DataFrame, offers: DataFrame, path: str, load_id: str
) -> DataFrame:
    """Recompute the estimate at ``path`` from the given jobs and offers, creating it if missing.

    Only changed rows are written. Returns the jobs whose instance type or cost changed.
    """
    table = KeyedTable(jobs.sparkSession, path, ["id"])
    priced_jobs = estimate_costs(jobs, offers).select(
        "id", "cluster_name", "instancetype", "spotprice", "job_cost"
    )
    change_kind = (
        when(isnull("old"), "added")
        .when(isnull("new"), "dropped")
        .when(col("old.instancetype") != col("new.instancetype"), "moved")
        .when(~equal_null("old.job_cost", "new.job_cost"), "repriced")
    )
    changes = table.replace(load_id, priced_jobs).select(
        "id",
        change_kind.alias("change_kind"),
        col("old.instancetype").alias("old_instancetype"),
        col("new.instancetype").alias("new_instancetype"),
        col("old.job_cost").alias("old_cost"),
        col("new.job_cost").alias("new_cost"),
    )
    return cast_decimals_to_double(changes.filter(isnotnull("change_kind")))
