"""Tests for star schema surrogate keys and referential integrity validation."""

from pathlib import Path

import pytest

from listinglake.gold import star
from listinglake.sources.versions import VersionStore
from tests.support.frames import make_timestamp, table

PARTS = [
    {
        "ref_no": "A",
        "scraped_at": make_timestamp(),
        "make": "x",
        "url": "https://user@a.example:80/p",
    },
    {"ref_no": "B", "scraped_at": make_timestamp(), "model": "x", "url": "/relative"},
    {
        "ref_no": "C",
        "scraped_at": make_timestamp(),
        "make": "",
        "model": "x",
        "url": "//b.example",
    },
]


def tables_of(spark, parts):
    orphan_prices = [{"ref_no": "unknown", "scraped_at": make_timestamp(100)}]
    return star.build_star_tables(
        table(spark, "silver_parts", parts),
        table(spark, "silver_prices", orphan_prices),
        table(spark, "silver_shipping", []),
    )


def test_dimension_members_have_distinct_and_stable_keys(spark, location):
    written_tables = star.write_star(tables_of(spark, PARTS), location)
    vehicles = set(written_tables["dim_vehicle"].collect())
    assert len({vehicle.vehicle_key for vehicle in vehicles}) == 4
    assert set(tables_of(spark, PARTS[1:])["dim_vehicle"].collect()) < vehicles
    hosts = {row.host for row in written_tables["dim_marketplace"].collect()}
    assert hosts == {"a.example", "b.example", None}
    partitions = [path.name for path in Path(location).glob("*/fact_*/quarter_start=*")]
    assert sorted(partitions) == [
        "quarter_start=2026-01-01",
        "quarter_start=2026-04-01",
    ]


@pytest.mark.parametrize("spoil", [lambda df: df.limit(1), lambda df: df.union(df)])
def test_missing_or_duplicate_dimension_rows_prevent_commit(spark, location, spoil):
    tables = tables_of(spark, PARTS)
    with pytest.raises(ValueError, match="inconsistent"):
        star.write_star(
            tables | {"dim_vehicle": spoil(tables["dim_vehicle"])}, location
        )
    assert not VersionStore(spark, location).committed()
