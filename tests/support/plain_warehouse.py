"""Pure-Python, record-by-record reference implementation of the warehouse logic."""

import hashlib
import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.types import ArrayType, MapType, StructType

from listinglake.schemas import (
    DOUBLE,
    BOOLEAN,
    LISTING,
    STRING,
    TIMESTAMP,
    get_listing_key_column,
)
from tests.support.frames import stored
from tests.support.plain_pages import parse_distinct_pages, extract_result_links

FIELD_DEFAULTS = {
    "currency": "$",
    "is_bargain_price": False,
    "verified_buyer": False,
    "reviews_scraped": 0,
}
BOOLEAN_STRINGS = dict.fromkeys("true t yes y on 1".split(), True) | dict.fromkeys(
    "false f no n off 0".split(), False
)
# Per silver table: the row key column and a function that extracts its values from a record.
ROW_KEY_SPECS = {
    "silver_parts": (None, lambda r: [None]),
    "silver_prices": (None, lambda r: [None]),
    "silver_shipping": (
        "destination_port",
        lambda r: [quote["destination_port"] for quote in r["shipping"]["options"]],
    ),
    "silver_similar": (
        "similar_ref_no",
        lambda r: [item["ref_no"] for item in r["similar_items"]],
    ),
    "silver_images": ("image_url", lambda r: r["images"]),
    "silver_reviews": (
        "review_id",
        lambda r: [
            review["review_id"] for review in (r["reviews"] or {}).get("reviews", [])
        ],
    ),
}


def require(condition):
    if not condition:
        raise ValueError("The value does not fit.")


def coerce_value(value, data_type):
    if isinstance(data_type, StructType):
        require(isinstance(value, dict))
        return {field.name: coerce_field(value, field) for field in data_type}
    if isinstance(data_type, ArrayType):
        require(isinstance(value, list))
        return [coerce_value(item, data_type.elementType) for item in value]
    if isinstance(data_type, MapType):
        require(isinstance(value, dict))
        return {
            k: None if v in (None, "-") else coerce_value(v, STRING)
            for k, v in value.items()
        }
    if data_type == STRING:
        require(isinstance(value, str))
        return value
    if data_type == TIMESTAMP:
        require(isinstance(value, str) and len(value) > 10)
        ts = datetime.fromisoformat(value)
        return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
    if data_type == BOOLEAN:
        require(str(value).lower() in BOOLEAN_STRINGS)
        return BOOLEAN_STRINGS[str(value).lower()]
    require(re.fullmatch(r"[-+0-9.e]+", str(value)))
    number = float(value)
    require(data_type == DOUBLE or (number.is_integer() and -(2**31) <= number < 2**31))
    return number if data_type == DOUBLE else int(number)


def coerce_field(record, field):
    data_type = field.dataType
    empty_by_type = {ArrayType: [], MapType: {}, StructType: {}}
    default = empty_by_type.get(type(data_type), FIELD_DEFAULTS.get(field.name))
    if isinstance(data_type, StructType) and field.name == "reviews":
        default = None
    value = record.get(field.name, default)
    return None if value is None and default is None else coerce_value(value, data_type)


def parse_payload(payload):
    """Parse a JSON payload into a typed record, or return None if it is invalid."""
    try:
        record = coerce_value(json.loads(payload or ""), LISTING)
    except ValueError:
        return None
    return None if None in (record["url"], record["scraped_at"]) else record


def compute_record_key(record):
    natural_key = "|".join(
        [record["ref_no"] or "", record["url"], record["scraped_at"].isoformat()]
    )
    return hashlib.sha256(natural_key.encode()).hexdigest()


def round_to_cents(amount):
    return (
        None
        if amount is None
        else Decimal(repr(amount)).quantize(Decimal(".01"), ROUND_HALF_UP)
    )


def iter_amounts(value):
    if isinstance(value, (dict, list)):
        for item in value.values() if isinstance(value, dict) else value:
            yield from iter_amounts(item)
    elif isinstance(value, float):
        yield value


def is_loadable(record):
    return record["ref_no"] is not None and all(
        abs(round_to_cents(a)) < 10**10 for a in iter_amounts(record)
    )


def extract_ref_no(href):
    return re.sub("/*$", "", href).rpartition("/")[2]


def crawl(search_pages, known_refs, page_limit=10):
    """Yield (crawl_id, page_no, result row count, new hrefs) for each crawled page with results."""
    crawls = defaultdict(dict)
    for page in search_pages:
        crawls[page["crawl_id"]][page["page_no"]] = page["html"]
    for crawl_id, pages in crawls.items():
        for page_no in range(1, page_limit + 1):
            hrefs = extract_result_links(pages.get(page_no))
            new_hrefs = [
                href
                for href in hrefs
                if href and extract_ref_no(href) not in known_refs
            ]
            if hrefs:
                yield crawl_id, page_no, len(hrefs), new_hrefs
            if not new_hrefs:
                break


class ReferenceWarehouse:
    """In-memory warehouse: bronze records by key, silver counts by (ref_no, scraped_at, row key)."""

    def __init__(self, data_dir=None):
        self.bronze = {}
        self.snapshots = {}
        self.new_quotes = []
        self.silver = {name: Counter() for name in ROW_KEY_SPECS}
        for row in stored(data_dir, "bronze_listings") if data_dir else []:
            key_fields = {name: row[name] for name in ("ref_no", "url", "scraped_at")}
            self.bronze[row["source_key"]] = json.loads(row["raw_json"]) | key_fields
        for name, (key_col, _) in ROW_KEY_SPECS.items() if data_dir else []:
            self.silver[name].update(
                (row[get_listing_key_column(name)], row["scraped_at"], row.get(key_col))
                for row in stored(data_dir, name)
            )

    def known(self):
        return {record["ref_no"] for record in self.bronze.values() if record["ref_no"]}

    def append(self, records):
        count_before = len(self.bronze)
        for record in records:
            self.bronze.setdefault(compute_record_key(record), record)
        return len(self.bronze) - count_before

    def promote(self, records_by_key):
        """Load records into silver; ``snapshots`` tracks those inserted into silver_parts."""
        inserted = {name: Counter() for name in ROW_KEY_SPECS}
        for _, record in sorted(records_by_key.items()):
            if not is_loadable(record):
                continue
            snapshot_key = record["ref_no"], record["scraped_at"]
            for name, (key_col, get_row_keys) in ROW_KEY_SPECS.items():
                for pos, row_key in enumerate(get_row_keys(record)):
                    key = (*snapshot_key, row_key)
                    if key in self.silver[name] or (
                        key_col is None and key in inserted[name]
                    ):
                        continue
                    inserted[name][key] += 1
                    if name == "silver_parts":
                        self.snapshots[snapshot_key] = record
                    if name == "silver_shipping":
                        self.new_quotes.append(record["shipping"]["options"][pos])
        for name, key_counts in inserted.items():
            self.silver[name] += key_counts
        return {name: key_counts.total() for name, key_counts in inserted.items()}

    def run(self, search_pages, detail_pages, mode):
        queue = [
            href
            for *_, new_hrefs in crawl(search_pages, self.known())
            for href in new_hrefs
        ]
        batch = page_records([page for page in detail_pages if page["url"] in queue])
        metrics = {"links_queued": len(queue), "bronze_listings": self.append(batch)}
        return metrics | self.promote(
            self.bronze if mode == "elt" else {compute_record_key(r): r for r in batch}
        )

    def contents(self):
        """Return the main fields and child row counts of each snapshot this instance loaded."""
        row_counts = defaultdict(Counter)
        for name, key_counts in self.silver.items():
            for (*snapshot_key, _), count in key_counts.items():
                row_counts[tuple(snapshot_key)][name] += count
        return [
            {
                **{name: record[name] for name in ("ref_no", "scraped_at", "url")},
                "title": record["specifications"].get("Product Name"),
                "make": record["specifications"].get("Make"),
                "current_price": round_to_cents(record["price"]["current_price"]),
                "shipping_rows": row_counts[snapshot_key]["silver_shipping"],
                "similar_rows": row_counts[snapshot_key]["silver_similar"],
                "image_rows": row_counts[snapshot_key]["silver_images"],
                "review_rows": row_counts[snapshot_key]["silver_reviews"],
            }
            for snapshot_key, record in self.snapshots.items()
        ]


def page_records(detail_pages):
    """Extract listing records from detail pages, skipping rejected pages."""
    specs_type = LISTING["specifications"].dataType
    return [
        page.record
        | {"specifications": coerce_value(page.record["specifications"], specs_type)}
        for page in parse_distinct_pages(detail_pages)
        if not page.unreadable
    ]
