"""Tests for data quality checks and summaries against hand-computed results on synthetic rows."""

from clustercost.capacity.fleet import reserved_capacity_plan
from clustercost.functions.times import DAY, HOUR
from clustercost.market.correlation import spot_price_correlation
from clustercost.operators.matching import join_cheapest_fit
from clustercost.operators.quotes import get_valid_quotes
from clustercost.quality.jobs import validate_job_history
from clustercost.quality.products import rejected_products
from clustercost.sources import schemas
from clustercost.workload import sizes
from tests import building
from tests.comparing import assert_same_rows
from tests.exports import product


def test_validation_tolerates_one_minute_mismatch_and_one_percent_violations(spark):
    valid_job = {
        "queued_time": 10,
        "start_time": 10,
        "end_time": 110,
        "walltime_secs": 100,
    }
    overrides = [
        *({"walltime_secs": secs} for secs in (160, 161)),
        *({"num_cores": 2, "cpu_time": secs} for secs in (200, 201, 202)),
        *[{"source_job_id": "7.head"}] * 2,
        {"start_time": None},
    ]
    jobs = building.jobs(
        spark, *(valid_job | override for override in overrides), *[valid_job] * 92
    )
    assert_same_rows(
        validate_job_history(jobs).drop("cluster_name"),
        [
            ("missing_needs", 100, 0, None, True),
            ("missing_times", 100, 1, 8, True),
            ("start_before_queue", 100, 0, None, True),
            ("end_before_start", 100, 0, None, True),
            ("walltime_mismatch", 100, 1, 2, True),
            ("cpu_over_capacity", 100, 2, 4, False),
            ("repeated_record", 100, 1, 7, True),
        ],
    )


def test_product_rejection_reason_is_first_failed_check(spark):
    documents = [
        product("c1.large", location="ARDEN"),
        # Deliberately truncated JSON document.
        product("c1.large")[:-1],
        product("c1.metal", location="Elsewhere"),
        product("c1a.large", vcpu="many"),
        product("c1.large", "n/a", memory="GiB"),
        product("c1.large", "1e-3"),
    ]
    price_list = building.table(
        spark, schemas.PRICE_LIST, ({"product_json": d} for d in documents)
    )
    region = {"region_code": "arden-1", "location_name": "Arden"}
    report = rejected_products(
        price_list, building.table(spark, schemas.CLOUD_REGIONS, [region])
    )
    reasons = ("unreadable", "unknown_location", "exotic", "no_specs", "no_price")
    assert_same_rows(report, enumerate(reasons, 2))


def test_core_buckets_include_upper_bound_and_subtotals_count_distinct_users(spark):
    runs = ((16, HOUR - 1, "ann"), (17, HOUR, "ann"), (None, HOUR, None))
    jobs = (dict(zip(("num_cores", "walltime_secs", "user_name"), run)) for run in runs)
    report = sizes.job_size_matrix(building.jobs(spark, *jobs))
    assert_same_rows(
        report.filter("gpu_class = 'all'").drop("gpu_class"),
        [
            *(("small", duration, 1, 1, 57_584) for duration in ("minutes", "all")),
            *(("medium", duration, 1, 1, 61_200) for duration in ("hours", "all")),
            *(("unknown", duration, 1, 0, 0) for duration in ("hours", "all")),
            ("all", "minutes", 1, 1, 57_584),
            ("all", "hours", 2, 1, 61_200),
            ("all", "all", 3, 1, 118_784),
        ],
    )


def test_runtime_exactly_five_mads_from_median_is_not_an_outlier(spark):
    base_job = {"user_name": "ann", "job_name": "fold", "exit_status": 0}
    runtimes = (90, 98, 98, 99, 99, 101, 101, 102, 102, 111)
    jobs = building.jobs(
        spark, *(base_job | {"walltime_secs": secs} for secs in runtimes)
    )
    assert_same_rows(
        sizes.runtime_outliers(jobs), [(10, "ann", "fold", 111, 100.0, 2.0, 5.5)]
    )


def test_capacity_exactly_at_utilization_threshold_is_reserved(spark):
    runs = ((100, 160, 1), (100, 130, 2), (199, 200, 5))
    jobs = (dict(zip(("start_time", "end_time", "node_ct"), run)) for run in runs)
    offers = building.offers(spark, {"instancetype": "c1.large", "spotprice": 0.1})
    report = reserved_capacity_plan(
        join_cheapest_fit(building.jobs(spark, *jobs), offers)
    )
    assert_same_rows(
        report.drop("instancetype"),
        [
            (1, 5, 125, 0),
            (10, 3, 123, 2),
            (30, 3, 123, 2),
            (60, 1, 61, 64),
            (90, 0, 0, 125),
        ],
    )


def test_correlation_requires_ten_overlapping_days_and_nonzero_variance(spark):
    def make_daily_quotes(instance_type: str, prices):
        price_points = ((day * DAY, str(price)) for day, price in enumerate(prices))
        return building.quotes(spark, *price_points, instancetype=instance_type)

    quotes = make_daily_quotes("up", range(1, 11)).union(
        make_daily_quotes("down", range(30, 10, -2))
    )
    quotes = quotes.union(make_daily_quotes("flat", [3] * 10)).union(
        make_daily_quotes("brief", range(1, 10))
    )
    assert_same_rows(
        spot_price_correlation(get_valid_quotes(quotes)).drop("availabilityzone"),
        [
            *(("brief", other_type, 9, None) for other_type in ("down", "flat", "up")),
            ("down", "flat", 10, None),
            ("down", "up", 10, -1.0),
            ("flat", "up", 10, None),
        ],
    )
