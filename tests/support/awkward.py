"""Generate small random test tables with many nulls, ties and malformed strings."""

import json
import random
from decimal import Decimal

from listinglake.schemas import LISTING
from tests.support.frames import make_timestamp, write_tables
from tests.support.plain_warehouse import coerce_value, compute_record_key

REF_NOS = ["", "É1", "b", *(f"A{n}" for n in range(27))]
NEW_REF_NOS = REF_NOS[-5:]
MONEY_VALUES = [
    None,
    *map(Decimal, "0 -5 0.01 9.50 10 10 11 19 20 20 25 49.99 9999999999.99".split()),
]
CURRENCIES = [None, "", "$", "$", "€", "£", "¤"]
PORTS = [None, "", "ST. ELVRIN'S", "Ørvane", "A, B"]
DATES = [
    None,
    "",
    "TBA",
    "Feb 30",
    "feb 29",
    " JUL 5 ",
    "Mar 01",
    "Jan 2",
    "2026-04-31",
    "2026-05-02",
]
COLUMN_VALUES = {
    "silver_parts": {
        "url": [
            None,
            "/relative",
            "https://a.example/x",
            "https://user@b.example:8080/y z",
        ],
        "title": [None, "", "Left Headlight", "50% off_", "a\\b", "Pièce"],
        "item_condition": [None, "Used", "USED", "New"],
        "make": [None, "", "Korvane", "KORVANE", "évrano", 'A "B", C', " x\n"],
        "model": [None, "M1", "m1", "Van"],
        "product_name": [None, "Lamp", "Lamp", "Lamp", "lamp", ""],
        "model_code": [None, "a", "A", "B"],
        "reg_year_month": [
            None,
            "2014/3",
            " 2014/03",
            "2010/-",
            "2014/13",
            "2050",
            "２０１９",
            "3/2014",
        ],
        "mileage": [
            None,
            "",
            "84,000 km",
            "52,500 MILES",
            "１２",
            ",",
            "2147483648",
            "1 kms",
        ],
        "engine_size": [
            None,
            "1,500cc",
            "1.5 L",
            "1.2345l",
            "0.00049999L",
            "1.L",
            "1500",
        ],
        "genuine_parts_no": [None, "-", "ab-1", "AB1", "x"],
        "description": [None, "", "one two three four", "One, two; THREE four"],
        "people_viewing": [None, 0, -1, 3, 3, -(2**31) + 1],
    },
    "silver_prices": {
        "currency": CURRENCIES,
        "original_price": MONEY_VALUES,
        "current_price": MONEY_VALUES,
        "you_save_amount": MONEY_VALUES,
        "you_save_percent": [None, 0, 5, 49, 51, 52],
        "is_bargain": [None, True, False],
    },
    "silver_shipping": {
        "destination_port": PORTS,
        "freight_method": [None, "SEA", "SEA", "AIR"],
        "price": [*MONEY_VALUES, Decimal(50)],
        "currency": CURRENCIES,
        "etd": DATES,
        "eta": DATES,
        "estimated_delivery": [
            None,
            "",
            "25-31 days",
            "1 WEEK",
            " 2 - 3weeks ",
            "12345 days",
            "7",
        ],
    },
    "silver_similar": {
        "similar_ref_no": [None, "gone", *REF_NOS],
        "price": MONEY_VALUES,
        "currency": CURRENCIES,
    },
    "silver_images": {
        "image_url": ["none.jpg"] * 300 + [f"{n}.jpg" for n in range(3000)]
    },
    "silver_reviews": {
        "review_id": [None, None, "", "1"],
        "rating": [None, 1, 5],
        "reviewer_name": [None, "Sam"],
        "review_date": [None, "12/01/2024", "01/05/2026", "Mar 2, 2026"],
        "verified_buyer": [None, True],
        "review_text": [None, "fine"],
    },
    "saved_searches": {
        "make": [None] * 6 + ["", "korv", "ÉVR", "k_rv", "kor\\vane", '"'],
        "model": [None] * 6 + ["m1", "van"],
        "category": [None] * 8 + ["left%light", "\\%", "f\\_", "\\\\", "50\\", "PIÈCE"],
        "min_price": [None] * 8 + [0.0, 10.0, 49.99, -1.0, float("nan")],
        "max_price": [None] * 6 + [20.0, 49.99, float("inf")],
        "sort_by": [
            None,
            "price_asc",
            "price_desc",
            "views",
            "oldest",
            "newest",
            "VIEWS",
        ],
        "page_no": [None, None, 1, 2, 7, 0, 2**31 - 1],
        "page_size": [None, 1, 5, 5, 100, 0, 101],
        "keywords": [None, "", "?!", "PIÈCE two", "unheard"],
    },
}


def write_edge_case_tables(output_dir, seed):
    """Write a skewed dataset in which one listing accounts for about a third of all rows."""
    rng = random.Random(seed)

    def sample_column_values(table_name):
        return {
            column: rng.choice(options)
            for column, options in COLUMN_VALUES[table_name].items()
        }

    def sample_snapshot_key():
        ref_no = "A0" if rng.random() < 1 / 3 else rng.choice(REF_NOS)
        first_day = 64 if ref_no in NEW_REF_NOS else -40
        return ref_no, make_timestamp(
            rng.randrange(first_day, 80, 2), microseconds=rng.choice([0, 0, -1, 1])
        )

    snapshot_keys = sorted({sample_snapshot_key() for _ in range(400)})
    rng.shuffle(snapshot_keys)

    def make_silver_rows(table_name, row_count_choices):
        return [
            {
                "ref_no": ref_no,
                "listing_ref_no": ref_no,
                "scraped_at": scraped_at,
                **sample_column_values(table_name),
            }
            for ref_no, scraped_at in snapshot_keys
            for _ in range(rng.choice(row_count_choices))
        ]

    def make_bronze_row(index):
        ref_no, scraped_at = rng.choice(
            [
                sample_snapshot_key(),
                rng.choice(snapshot_keys[:20]),
                (None, make_timestamp()),
            ]
        )
        price = rng.choice(
            [None, 1.005, 2.675, 20.0, 20.0, 9999999999.99, 9999999999.995]
        )
        record = coerce_value(
            {
                "url": f"https://a.example/{index}",
                "scraped_at": scraped_at.isoformat(),
                "ref_no": ref_no,
                "item_location": rng.choice([None, "", "Yard"]),
                "price": {"current_price": price},
                "images": rng.choices(["none.jpg", "new.jpg"], k=rng.randrange(4)),
                "shipping": {
                    "options": [
                        {"destination_port": p} for p in rng.choices(PORTS, k=3)
                    ]
                },
                "similar_items": [
                    {"ref_no": rng.choice([None, "A0"]), "price": -0.005}
                ],
                "reviews": rng.choice(
                    [None, {"reviews": [{}, {}, {"review_id": "1"}]}]
                ),
            },
            LISTING,
        )
        record["specifications"] = {
            key: rng.choice([None, "", "-", "--", "x"])
            for key in rng.sample(
                ["Make", "make", "Product Name", "Genuine Parts No.", "棚"], 3
            )
        }
        raw_json = json.dumps(record, default=lambda timestamp: timestamp.isoformat())
        return {
            **record,
            "source_key": compute_record_key(record),
            "raw_json": raw_json,
        }

    return write_tables(
        output_dir,
        silver_parts=make_silver_rows("silver_parts", [1] * 9 + [0]),
        silver_prices=make_silver_rows("silver_prices", [1] * 9 + [0]),
        silver_shipping=make_silver_rows("silver_shipping", range(5)),
        silver_similar=make_silver_rows("silver_similar", [0, 0, 0, 0, 1, 2]),
        silver_images=make_silver_rows("silver_images", range(3)),
        silver_reviews=make_silver_rows("silver_reviews", range(3)),
        bronze_listings=[make_bronze_row(index) for index in range(120)],
        saved_searches=[
            {"search_id": n, **sample_column_values("saved_searches")}
            for n in range(150)
        ],
        currency_rates=[
            {
                "currency": currency,
                "rate_date": make_timestamp(day).date(),
                "usd_rate": rate,
            }
            for currency in ("€", "£", "$")
            for day in rng.sample(range(-20, 60), 8)
            for rate in [rng.choice([None, Decimal("1.084999"), Decimal("0.5")])]
        ],
    )
