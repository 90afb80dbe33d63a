"""Tests for building price sheets from synthetic product documents and spot quotes."""

import json

import pytest

from clustercost.defaults import HOME_REGION
from clustercost.operators.offers import build_offers
from clustercost.plans.pricing import run_pricing
from clustercost.sources.prices import read_price_sheet, read_price_sheets
from clustercost.sources.tables import read_price_sources
from tests.comparing import assert_same_rows
from tests.exports import (
    PRICE_SHEET_CSV,
    get_data_file_mtimes,
    product,
    quote,
    write_lines,
    write_price_folder,
)


def make_price_sources(spark, directory, products, quotes):
    return read_price_sources(spark, write_price_folder(directory, products, quotes))


def test_offers_use_lowest_price_among_latest_quotes(spark, tmp_path):
    products = [
        product("c25.large", "0.085"),
        product("r24.xlarge", "1.0", memory="30.5 GiB"),
        product("m25ad.large", "0.1030051"),
        product("p23.8xlarge", "12.24", gpu="4"),
        product("r9.huge", "120", memory="1,952 GiB"),
        product("c9.free", "0"),
    ]
    quotes = [
        quote("c25.large", "0.001", day=1),
        quote("c25.large", "0.030", day=2),
        quote("c25.large", "0.032", day=3),
        quote("c25.large", "0.002", day=4, zone="elsewhere"),
        quote("c25.large", "0.003", day=4, kind="Windows"),
        quote("r24.xlarge", "0.9"),
        quote("p23.8xlarge", "13.000005"),
        quote("r9.huge", "99.0"),
        quote("c9.free", "0.5"),
    ]
    offers = build_offers(make_price_sources(spark, tmp_path, products, quotes))
    assert_same_rows(
        offers.select(
            "instancetype", "memory", "gpu", "ondemandprice", "spotprice", "discount"
        ),
        [
            ("c25.large", 4, 0, 0.085, 0.03, 64),
            ("r24.xlarge", 31, 0, 1.0, 0.9, 9),
            ("m25ad.large", 4, 0, 0.10301, 0.0, 0),
            ("p23.8xlarge", 4, 4, 12.24, 13.00001, -6),
            ("r9.huge", 1952, 0, 120.0, 0.0, 0),
            ("c9.free", 4, 0, 0.0, 0.5, None),
        ],
    )


def test_excludes_exotic_ineligible_and_malformed_products(spark, tmp_path):
    products = [
        *map(
            product, ("m25a.large", "p23dn.24xlarge", "m25.metal", "g23.4xlarge", "c25")
        ),
        product("c25.large", tenancy="Dedicated"),
        product("c25.large", location="Elsewhere"),
        product("c25.large", vcpu="many"),
        product("c25.large", "n/a"),
        product("c25.large")[:-1],
        product("C25.Large", tenancy="SHARED", location="ARDEN"),
    ]
    offers = build_offers(make_price_sources(spark, tmp_path, products, []))
    assert_same_rows(
        offers.select("region_code", "instancetype"), [(HOME_REGION, "C25.Large")]
    )


@pytest.mark.parametrize("indent", [None, 4])
def test_saved_api_pages_yield_same_offers_as_json_lines(spark, tmp_path, indent):
    products = [product("c25.large"), product("m25.large")]
    quotes = [quote("c25.large", "0.05")]
    pages = (
        {"PriceList": products},
        {"SpotPriceHistory": list(map(json.loads, quotes))},
    )
    serialized_pages = (
        [json.dumps(page | {"NextToken": ""}, indent=indent)] for page in pages
    )
    offers = build_offers(
        make_price_sources(spark, tmp_path, *serialized_pages)
    ).select("instancetype", "spotprice")
    assert_same_rows(offers, [("c25.large", 0.05), ("m25.large", 0.0)])


@pytest.mark.parametrize(
    "text", ["type,price", '{"Quotes": []}', '{"SpotPriceHistory": []}']
)
def test_quote_file_without_parsable_quotes_raises(spark, tmp_path, text):
    with pytest.raises(
        ValueError, match="spot_quotes.json holds no readable spot quote"
    ):
        make_price_sources(spark, tmp_path, [], [text])


def test_logs_count_of_malformed_quote_lines(spark, tmp_path, caplog):
    make_price_sources(
        spark, tmp_path, [], [quote("c25.large", "0.05"), "cut off", "", "{"]
    )
    assert "2 lines hold no readable spot quote" in caplog.text


def test_rerun_overwrites_only_requested_region(spark, tmp_path):
    sheets_dir = tmp_path / "sheets"
    products = [product("c25.large", "0.085"), product("c25.large", location="Brae")]
    old_sources, new_sources = (
        make_price_sources(
            spark, tmp_path / price, products, [quote("c25.large", price)]
        )
        for price in ("0.03", "0.05")
    )
    assert run_pricing(old_sources, str(sheets_dir)).report == {
        "regions": [HOME_REGION, "brae-1"],
        "offers": 2,
    }
    (sheet_path,) = (sheets_dir / HOME_REGION).rglob("part-*.csv")
    assert sheet_path.read_text().splitlines() == [
        "discount,gpu,instancetype,memory,ondemandprice,spotprice,vcpu",
        "64,0,c25.large,4,0.08500,0.03000,2",
    ]
    other_region_mtimes = get_data_file_mtimes(sheets_dir / "brae-1")

    run_pricing(new_sources, str(sheets_dir), [HOME_REGION])

    stored_offers = read_price_sheets(spark, str(sheets_dir))
    prices = stored_offers.select("region_code", "spotprice")
    assert_same_rows(prices, [(HOME_REGION, 0.05), ("brae-1", 0.0)])
    assert stored_offers.select("offer_id").distinct().count() == 2
    assert get_data_file_mtimes(sheets_dir / "brae-1") == other_region_mtimes
    with pytest.raises(ValueError, match="no sheet for region"):
        read_price_sheet(spark, str(sheets_dir), "nowhere-1")


def test_rejects_unknown_region_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown region: nowhere-1"):
        run_pricing(
            make_price_sources(spark, tmp_path, [], []),
            str(tmp_path / "sheets"),
            ["nowhere-1"],
        )
    assert not (tmp_path / "sheets").exists()


def test_price_sheet_columns_are_resolved_by_case_insensitive_name(spark, tmp_path):
    offers = read_price_sheet(
        spark, write_lines(tmp_path / "sheet.csv", PRICE_SHEET_CSV)
    )
    assert tuple(offers.first())[1:] == (
        HOME_REGION,
        "c25.large",
        2,
        4,
        0,
        0.085,
        0.03,
        64,
    )
    with pytest.raises(ValueError, match="lacks the columns vcpu"):
        read_price_sheet(
            spark,
            write_lines(tmp_path / "bad.csv", PRICE_SHEET_CSV.replace("vCPU", "cpus")),
        )
