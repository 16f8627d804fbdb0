"""Test each job against small, hand-calculated examples that cover its edge cases.

Day 0 is Sunday, 1 March 2026.
"""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from listinglake.schemas import MONEY, TABLES
from tests.support.frames import (
    assert_same_rows,
    make_timestamp,
    collect_dicts,
    write_tables,
)
from tests.support.jobs import JOBS

FEBRUARY, MARCH, APRIL = (date(2026, month, 1) for month in (2, 3, 4))


def make_date(day):
    return make_timestamp(day).date()


def rows(table, columns, *records):
    """Build ``{table: rows}`` from ``(ref_no, day, *values)`` tuples.

    ``columns`` holds the space-separated column names for ``values``.
    """
    money_columns = {field.name for field in TABLES[table] if field.dataType == MONEY}
    return {
        table: [
            {
                "ref_no": ref_no,
                "listing_ref_no": ref_no,
                "scraped_at": make_timestamp(day),
            }
            | {
                name: (
                    Decimal(str(value))
                    if name in money_columns and value is not None
                    else value
                )
                for name, value in zip(columns.split(), values, strict=True)
            }
            for ref_no, day, *values in records
        ]
    }


def offers(columns, *snapshots):
    """Build silver_parts and silver_prices rows from ``(ref_no, day, price, *values)`` tuples.

    ``columns`` holds the space-separated silver_parts column names for ``values``.
    """
    parts = rows("silver_parts", columns, *((*row[:2], *row[3:]) for row in snapshots))
    return parts | rows(
        "silver_prices", "current_price", *(row[:3] for row in snapshots)
    )


def links(*edges, day=0):
    return rows(
        "silver_similar", "similar_ref_no", *((src, day, dst) for src, dst in edges)
    )


def record(location, price, viewers=None, country=None, rating=None, is_bargain=False):
    return json.dumps(
        {
            "item_location": location,
            "people_viewing_now": viewers,
            "price": {"current_price": price, "is_bargain_price": is_bargain},
            "shipping": {"destination_country": country},
            "reviews": rating and {"average_rating": rating},
        }
    )


SAMPLE_OFFERS = offers(
    "make title people_viewing",
    ("a", 0, 30, "Korvane", "Lamp 50%", 1),
    ("b", 1, 10, "ÉVRANO", "Lamp", None),
    ("c", 2, None, "korvane", "Door", 7),
    ("d", 3, 10, None, "", 7),
) | {
    "saved_searches": [
        {"search_id": 1, "sort_by": "price_asc", "page_no": 2, "page_size": 3},
        {
            "search_id": 2,
            "min_price": 0.0,
            "max_price": 29.995,
            "sort_by": "price_desc",
        },
        {"search_id": 3, "make": "é"},
        {"search_id": 4, "make": "%", "sort_by": "views", "page_size": 2},
        {"search_id": 5, "make": "k_r", "category": "\\%"},
        {"search_id": 6, "min_price": 20.0, "max_price": 5.0},
        {"search_id": 7, "page_size": 101},
    ]
}

# Job name -> (input tables, expected rows). Expected values follow the output column order.
CASES = {
    "delivery_duration_trends": (
        rows(
            "silver_shipping",
            "etd eta",
            ("a", 1, "2026-04-01", "2026-04-11"),
            ("b", 7, "2026-04-01", "2026-04-21"),
            ("c", 7, "2026-04-09", "2026-04-01"),
            ("a", 8, "TBA", None),
            ("a", 22, "2026-04-01", "2026-04-01"),
        ),
        [
            (None, None, make_date(1), 3, 2, 15.0, 20, None),
            (None, None, make_date(8), 1, 0, None, None, 15.0),
            (None, None, make_date(22), 1, 1, 0.0, 0, None),
        ],
    ),
    "landed_cost": (
        rows("silver_prices", "current_price", ("a", 0, 90), ("a", 1, 80), ("a", 2, 0))
        | rows(
            "silver_shipping",
            "destination_port freight_method price currency",
            ("a", 0, "P", "OLD", 1, "$"),
            ("a", 1, "P", "SEA", 20, ""),
            ("a", 1, "P", "AIR", 20, "$"),
            ("a", 1, "P", "EURO", 5, "€"),
            ("a", 2, "P", "UNPRICED", 2, "$"),
        ),
        [
            (
                "a",
                "P",
                make_timestamp(1),
                "SEA",
                "$",
                Decimal("80.00"),
                Decimal("20.00"),
                Decimal("100.00"),
                0.2,
            )
        ],
    ),
    "port_comparison": (
        rows(
            "silver_shipping",
            "destination_port freight_method price",
            *(
                ("a", 0, port, "SEA", price)
                for port, price in [("P", 10), ("P", 99), ("Q", 30)]
            ),
            *(
                ("b", 0, port, "SEA", price)
                for port, price in [("P", 8), ("Q", 8), ("R", 0)]
            ),
            ("b", 0, "R", "AIR", 1),
        ),
        [("SEA", "P", "Q", 2, 1, 0, 2.0)],
    ),
    "marketplace_daily_activity": (
        rows("silver_parts", "", ("a", 0), ("a", 1.9), ("b", 1), ("c", 3)),
        [
            (make_date(0), 1, 0, 1, 1, 0.0),
            (make_date(1), 1, 0, 2, 2, 0.5),
            (make_date(2), 0, 2, 0, 2, None),
            (make_date(3), 1, 0, 1, 3, 0.0),
        ],
    ),
    "periodic_market_reports": (
        offers("make", ("a", 0, 10, "x"), ("a", 1, 20, "X"), ("b", 1, 90, "X")),
        [
            ("day", make_date(0), "X", 1, 1, 1, 0, 10.0, 10.0),
            ("day", make_date(1), "X", 2, 2, 1, 0, 55.0, 55.0),
            ("week", make_date(-6), "X", 1, 1, 1, 0, 10.0, 10.0),
            ("week", make_date(1), "X", 2, 2, 1, 0, 55.0, 55.0),
            ("month", MARCH, "X", 3, 2, 2, 0, 40.0, 20.0),
        ],
    ),
    "inventory_drilldown": (
        offers(
            "make model",
            ("a", 0, 5, "y", "m"),
            ("a", 1, None, "x", None),
            ("b", 0, 8, "X", "m"),
        ),
        [
            (3, "X", None, None, 1, 0, None, None),
            (3, "X", "M", None, 1, 1, 8.0, 8.0),
            (2, "X", None, None, 1, 0, None, None),
            (2, "X", "M", None, 1, 1, 8.0, 8.0),
            (1, "X", None, None, 2, 1, 8.0, 8.0),
            (0, None, None, None, 2, 1, 8.0, 8.0),
        ],
    ),
    "top_inventory": (
        rows(
            "silver_parts",
            "make",
            *[("a", -1, "x"), ("b", -1, "y")],
            *[
                ("a", 0, "x"),
                ("a", 1, "x"),
                ("b", 0, "Y"),
                ("c", 0, "y"),
                ("d", 0, None),
            ],
        ),
        [
            (FEBRUARY, "make", 1, "X", 1, 0.5, None),
            (FEBRUARY, "make", 2, "Y", 1, 0.5, None),
            (MARCH, "make", 1, "Y", 2, 0.5, 2),
            (MARCH, "make", 2, "X", 1, 0.25, 1),
        ],
    ),
    "location_performance": (
        rows(
            "bronze_listings",
            "source_key raw_json",
            ("a", 0, "0", record("Old", 1.0)),
            ("a", 1, "2", record("Tied", 2.0)),
            ("a", 1, "1", record("Yard", 10.0, 3, "Norland", 4, True)),
            ("b", 0, "3", record("Yard", 15.0, None, "Norland")),
            ("c", 0, "4", record(None, None)),
            ("", 0, "5", record("Yard", 99.0)),
        ),
        [("Yard", 2, 1, 1, 12.5, 3.0, 4.0), (None, 1, 0, 0, None, None, None)],
    ),
    "similar_price_benchmark": (
        rows(
            "silver_prices",
            "current_price",
            *[
                ("a", 5, 30),
                ("b", -300, 10),
                ("b", 4, 0),
                ("b", 6, 1),
                ("c", 5, 20),
                ("d", 6, 5),
            ],
        )
        | links("ab", "ab", "ac", "ad", "aa", ("a", None), day=5),
        [("a", make_timestamp(5), Decimal("30.00"), 2, 15.0, 2.0, "b")],
    ),
    # Q1 = 100 and Q3 = 400, so the outlier bounds are Q1 / 4 ** 1.5 and Q3 * 4 ** 1.5.
    "price_outliers": (
        offers(
            "product_name",
            *(
                (str(p), 0, p, "Lamp")
                for p in (12, 13, 100, 150, 200, 300, 400, 3199, 3201)
            ),
            ("too few", 0, 1, "Door"),
        ),
        [
            ("12", "Lamp", Decimal("12.00"), "low", 12.5, 3200.0, 9),
            ("3201", "Lamp", Decimal("3201.00"), "high", 12.5, 3200.0, 9),
        ],
    ),
    "suspicious_discounts": (
        rows(
            "silver_prices",
            "original_price current_price",
            *[("a", -0.5, None, 500), ("a", 0, None, 100), ("a", 30, 150, 90)],
            *[("b", 0, 900, 100), ("b", 1, 110, 50)],
        ),
        [
            (
                "a",
                make_timestamp(30),
                Decimal("150.00"),
                Decimal("90.00"),
                Decimal("100.00"),
                1,
                1.5,
                True,
            )
        ],
    ),
    "daily_latest_prices": (
        rows(
            "silver_prices",
            "current_price",
            ("a", 0.9, None),
            ("a", 0.1, 7),
            ("a", 0, 9),
        ),
        [
            (
                "a",
                make_date(0),
                make_timestamp(0.9),
                None,
                None,
                None,
                None,
                3,
                Decimal("7.00"),
                Decimal("9.00"),
            )
        ],
    ),
    "discount_distribution": (
        rows(
            "silver_prices",
            "original_price current_price is_bargain",
            *[
                ("a", 0, 100, 80, True),
                ("a", 1, 100, 70.01, None),
                ("b", 0, 100, 80.01, False),
            ],
            *[("c", 0, None, 5, True), ("d", 0, 100, 0, True)],
        ),
        [
            (MARCH, 20, 2, 1, 1, 0.5),
            (MARCH, 10, 1, 1, 0, 0.25),
            (MARCH, -1, 1, 1, 1, 0.25),
        ],
    ),
    "price_volatility": (
        rows(
            "silver_prices",
            "current_price",
            *[
                ("a", 4, 10),
                ("a", 0, 10),
                ("a", 1, 20),
                ("a", 2, 0),
                ("a", 3, 10),
                ("b", 0, 5),
            ],
        ),
        [("a", 4, Decimal("10.00"), Decimal("10.00"), 1, 1, math.log(2), 0.5)],
    ),
    "rolling_price_trends": (
        offers(
            "product_name",
            *[("a", 0, 10, "Lamp"), ("b", 27, 99, "Lamp"), ("b", 27.5, 20, "Lamp")],
            ("c", 28, 40, "Lamp"),
        ),
        [
            ("Lamp", make_date(0), 1, 10.0, 10.0),
            ("Lamp", make_date(27), 2, 15.0, 15.0),
            ("Lamp", make_date(28), 2, 30.0, 30.0),
        ],
    ),
    "depreciation_by_age": (
        offers(
            "product_name reg_year_month",
            *[("a", 0, 50, "Lamp", "2025/3"), ("b", 0, 12.5, "Lamp", "2023/13")],
            ("c", 0, 7, "Lamp", "2027"),
            *[("d", 0, 1, "Door", "2020"), ("e", 0, 2, "Door", "2020")],
        ),
        [("Lamp", 2, 2.0, 100.0, 0.5)],
    ),
    "saved_search_counts": (
        SAMPLE_OFFERS,
        [
            *[(1, False, 4, 2), (2, False, 2, 1), (3, False, 1, 1), (4, False, 3, 2)],
            *[(5, False, 1, 1), (6, False, 0, 0), (7, True, None, None)],
        ],
    ),
    "saved_search_pages": (
        SAMPLE_OFFERS
        | rows("silver_images", "image_url", ("a", 0, "z.jpg"), ("a", 0, "a.jpg")),
        [
            (1, 4, "c", make_timestamp(2), "Door", 7, None, None),
            (2, 1, "b", make_timestamp(1), "Lamp", None, 10.0, None),
            (2, 2, "d", make_timestamp(3), "", 7, 10.0, None),
            (3, 1, "b", make_timestamp(1), "Lamp", None, 10.0, None),
            (4, 1, "c", make_timestamp(2), "Door", 7, None, None),
            (4, 2, "a", make_timestamp(0), "Lamp 50%", 1, 30.0, "z.jpg"),
            (5, 1, "a", make_timestamp(0), "Lamp 50%", 1, 30.0, "z.jpg"),
        ],
    ),
    "price_features": (
        offers(
            "product_name reg_year_month mileage",
            ("a", 0, 10, "Lamp", "2020/1", "1,000 miles"),
            ("b", 28, 30, "Lamp", "2030", None),
            ("b", 29, 50, "Lamp", None, "unknown"),
        )
        | rows("silver_shipping", "price", ("a", 0, 5), ("a", 0, 2), ("a", 0, None)),
        [
            ("a", make_timestamp(0), Decimal("10.00"), 6, 1609, 0.0, 0.2, 0, None),
            ("b", make_timestamp(28), Decimal("30.00"), None, None, 0.0, None, 0, 10.0),
            ("b", make_timestamp(29), Decimal("50.00"), None, None, 0.0, None, 1, None),
        ],
    ),
    "feature_drift": (
        rows(
            "silver_parts",
            "people_viewing",
            *((ref, -1, viewers) for ref, viewers in zip("abcde", [1, 2, 3, 4, None])),
            *((ref, 0, viewers) for ref, viewers in zip("abcd", [3, 3, 4, 5])),
            *((ref, 31, 9) for ref in "abcd"),
            ("a", 100, 1),
        ),
        [
            ("people_viewing", MARCH, 4, 4, 0.5, False),
            ("people_viewing", APRIL, 4, 4, 1.0, True),
        ],
    ),
    "relisting_groups": (
        rows(
            "silver_parts",
            "genuine_parts_no reg_year_month mileage",
            ("a", 2, None, None, None),
            *[("b", 1, "ab-1", "2020", "9"), ("c", 1, "AB 1", "2020", "9")],
            *((str(n), 0, "-", "2020", "9") for n in range(11)),
        )
        | rows(
            "silver_images",
            "image_url",
            *[("a", 2, "own.jpg"), ("b", 1, "own.jpg")],
            *((str(n), 0, "placeholder.jpg") for n in range(11)),
        ),
        [
            ("a", make_timestamp(2), "b", 3),
            ("b", make_timestamp(1), "b", 3),
            ("c", make_timestamp(1), "b", 3),
        ],
    ),
    "cheaper_alternatives": (
        offers(
            "product_name",
            *(
                (ref, 0, price, "Lamp")
                for ref, price in zip("abcde", [50, 60, 70, 40, 10])
            ),
            ("f", 0, 1, "Door"),
        )
        | links("ab", "bc", "cd", "de", "ea", "af"),
        [
            ("a", Decimal("50.00"), "d", Decimal("40.00"), 3),
            ("b", Decimal("60.00"), "e", Decimal("10.00"), 3),
            ("c", Decimal("70.00"), "e", Decimal("10.00"), 2),
            ("d", Decimal("40.00"), "e", Decimal("10.00"), 1),
        ],
    ),
    "similar_item_families": (
        links("bc", "cb", "cb", "cd", "dc", "ab", "ee", ("b", None)),
        [("b", 1, "b", 3), ("c", 2, "b", 3), ("d", 1, "b", 3)],
    ),
    "normalize_currencies": (
        rows(
            "silver_prices",
            "currency original_price current_price",
            *[("a", 0, "€", 4, 3), ("b", 3, "€", None, 0.05), ("c", 0, "", 1, 2)],
        )
        | {
            "currency_rates": [
                {"currency": "€", "rate_date": make_date(day), "usd_rate": rate}
                for day, rate in [(1, Decimal("1.1")), (2, None), (4, Decimal(9))]
            ]
        },
        [
            ("a", make_timestamp(0), "€", None, None, None, None, 0.25),
            (
                "b",
                make_timestamp(3),
                "€",
                make_date(1),
                Decimal("1.100000"),
                Decimal("0.06"),
                None,
                None,
            ),
            (
                "c",
                make_timestamp(0),
                "$",
                None,
                Decimal("1.000000"),
                Decimal("2.00"),
                Decimal("1.00"),
                None,
            ),
        ],
    ),
    "vehicle_generations": (
        rows(
            "silver_parts",
            "make model model_code reg_year_month",
            *[("a", 0, "x", "m", "z1", "2001"), ("b", 0, "X", "M", "Z1", "2012/5")],
            *[("c", 0, "x", "m", "a2", "1990"), ("c", 1, "x", "m", "a2", "2010/-")],
            *[("d", 0, "x", "m", "a2", "2027"), ("e", 0, "x", "m", None, "2000")],
        ),
        [("X", "M", "Z1", 1, 2001, 2012, 2), ("X", "M", "A2", 2, 2010, 2010, 1)],
    ),
    "listing_change_log": (
        rows(
            "silver_parts",
            "make",
            ("a", 2, None),
            ("a", 0, "x"),
            ("a", 1, "X"),
            ("a", 3, None),
        ),
        [
            ("a", make_timestamp(1), "make", make_timestamp(0), "x", "X"),
            ("a", make_timestamp(2), "make", make_timestamp(1), "X", None),
        ],
    ),
    "deduplicate_reviews": (
        rows(
            "silver_reviews",
            "review_id rating review_text",
            *[
                ("a", 2, "7", 1, "edited"),
                ("a", 0, "7", 5, "fine"),
                ("b", 0, "7", 5, "fine"),
            ],
            *[("a", 1, None, 3, "fine"), ("a", 1, None, 4, "fine")],
        ),
        [
            (
                1,
                "a",
                "7",
                1,
                None,
                None,
                "edited",
                make_timestamp(0),
                make_timestamp(2),
                2,
            ),
            (
                3,
                "b",
                "7",
                5,
                None,
                None,
                "fine",
                make_timestamp(0),
                make_timestamp(0),
                1,
            ),
            (
                5,
                "a",
                None,
                4,
                None,
                None,
                "fine",
                make_timestamp(1),
                make_timestamp(1),
                2,
            ),
        ],
    ),
    "quality_scores": (
        rows(
            "silver_parts",
            "title make",
            *[("a", 0, "Lamp", "X"), ("b", 0, "", None), ("c", 0, "D", "X")],
        )
        | rows(
            "silver_prices",
            "original_price current_price",
            *[("a", 0, 20, 10), ("b", 0, None, 0), ("d", 0, 5, 9)],
        ),
        [(make_date(0), 4, 7 / 24, 0.75, 0.5)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")

    def run_job(name):
        result_df = JOBS[name](spark, write_tables(base_dir / name, **CASES[name][0]))
        return result_df.columns, collect_dicts(result_df)

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_job, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_expected_rows(results, name):
    columns, actual = results[name].result()
    assert_same_rows(
        actual, [dict(zip(columns, row, strict=True)) for row in CASES[name][1]]
    )
