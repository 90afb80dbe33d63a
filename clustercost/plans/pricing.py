"""Batch job that builds regional price sheets from the price list and spot quotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from clustercost.operators.offers import build_offers
from clustercost.plans.results import JobResult, ObservedMetrics, finish
from clustercost.sources.prices import PriceSources, write_price_sheets
from clustercost.sources.scratch import materialize


def resolve_region_codes(
    regions: DataFrame, requested: Sequence[str] | None = None
) -> list[str]:
    """Return the ``requested`` region codes (default: all). Unknown codes raise ``ValueError``."""
    known_codes = {row.region_code for row in regions.select("region_code").collect()}
    selected_codes = known_codes if requested is None else set(requested)
    if selected_codes - known_codes:
        raise ValueError(
            f"unknown region: {', '.join(sorted(selected_codes - known_codes))}"
        )
    return sorted(selected_codes)


def run_pricing(
    sources: PriceSources, sheets_path: str, regions: Sequence[str] | None = None
) -> JobResult:
    """Build offers for ``regions`` (default: all) and overwrite their sheets in ``sheets_path``."""
    region_codes = resolve_region_codes(sources.regions, regions)
    observed_offers = ObservedMetrics(
        build_offers(sources.in_regions(region_codes)), offers=count("*")
    )
    offers = materialize(observed_offers.rows, "offers")
    write_price_sheets(offers, sheets_path, region_codes)
    return finish("pricing", offers, regions=region_codes, **observed_offers.figures())
