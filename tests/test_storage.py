"""Tests for versioned storage, file formats and warehouse tables."""

import json
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from listinglake.ingest.bronze import listing_json_files
from listinglake.plans.administration import import_history
from listinglake.schemas import DOUBLE, LISTING, LONG, TABLES, STRING, struct
from listinglake.session import run_concurrently
from listinglake.sources import json_files, versions
from listinglake.sources.csv_files import publish_csv
from listinglake.sources.history_table import HIGHEST_ID
from listinglake.sources.literals import create_literal_df
from listinglake.sources.storage import (
    StoragePath,
    new_output_path,
    get_shared_dir,
    stage,
    stage_result,
    staging_scope,
)
from listinglake.sources.versions import (
    VersionedTable,
    VersionStore,
    publish,
    read_published,
)
from listinglake.sources.warehouse import LAYER_BY_TABLE, Warehouse
from tests.support.frames import (
    assert_same_rows,
    make_timestamp,
    collect_dicts,
    stored,
    table,
    write_tables,
)
from tests.support.plain_warehouse import parse_payload

KEY_VALUE_SCHEMA = struct(key=STRING, value=LONG)


def make_key_value_df(spark, **values):
    return create_literal_df(spark, values.items(), KEY_VALUE_SCHEMA)


def test_output_path_uses_configured_checkpoint_dir(spark):
    assert new_output_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/x-"
    )


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_upserts_replays_and_compaction(spark, location, monkeypatch):
    monkeypatch.setattr(versions, "COMPACT_AFTER", 2)
    versioned_table = VersionedTable(spark, location, KEY_VALUE_SCHEMA, ["key"])
    assert versioned_table.read().count() == 0
    for version in range(6):
        versioned_table.upsert(
            make_key_value_df(spark, shared=version, **{f"k{version}": version}),
            version=version,
        )
        versioned_table.upsert(make_key_value_df(spark, shared=-1), version=version)
    assert dict(versioned_table.read().collect()) == {
        "shared": 5,
        **{f"k{n}": n for n in range(6)},
    }
    assert dict(versioned_table.read(before=2).collect()) == {
        "shared": 1,
        "k0": 0,
        "k1": 1,
    }
    assert versioned_table.read(
        among=make_key_value_df(spark, shared=0).select("key")
    ).collect() == [("shared", 5)]
    assert (
        len(versioned_table.versions.live())
        == len(versioned_table.versions.superseded())
        == 3
    )


def test_uncommitted_version_is_not_visible_to_readers(spark, location):
    publish(make_key_value_df(spark, a=1), location)
    with pytest.raises(OSError, match="lost"), VersionStore(
        spark, location
    ).writing() as path:
        make_key_value_df(spark, a=2).write.parquet(path)
        raise OSError("lost")
    assert read_published(spark, location).collect() == [("a", 1)]
    assert publish(make_key_value_df(spark, a=3), location).collect() == [("a", 3)]


def test_csv_round_trips_special_characters_and_is_replaced_on_rerun(spark, location):
    texts = [
        None,
        "",
        " ",
        "a,b",
        'say "x"',
        '""',
        "back\\",
        "\\N",
        "ÉV\nRANO",
        "a\r\nb",
        "#1",
    ]
    rows = [
        (kind, text, 0.1 + 0.2 if text else None)
        for kind in ("day", "week")
        for text in texts
    ]
    df = create_literal_df(spark, rows, struct(kind=STRING, text=STRING, value=DOUBLE))
    publish_csv(df.limit(3), location, "kind")
    assert sorted(publish_csv(df, location, "kind").collect(), key=str) == sorted(
        df.collect(), key=str
    )
    files = sorted(Path(location).glob("*1-whole-*/*/*.csv"))
    assert [file.read_text().splitlines()[0] for file in files] == [
        "kind,text,value"
    ] * 2


def test_json_files_round_trip_as_indented_arrays(
    spark, data_dir, location, monkeypatch
):
    monkeypatch.setattr(json_files, "RECORDS_PER_FILE", 20)
    source_records = [
        json.loads(row["raw_json"]) for row in stored(data_dir, "bronze_listings")
    ]
    assert listing_json_files(spark, data_dir, location).count() == len(source_records)
    texts = [file.read_text("utf-8") for file in Path(location).glob("*/[!._]*")]
    assert "[]" in texts and all(
        text == "[]" or text.startswith("[\n  {\n    ") for text in texts
    )
    assert max(len(json.loads(text)) for text in texts) == 20

    def canonicalize(record):
        scraped_at = parse_payload(json.dumps(record, default=str))["scraped_at"]
        return json.dumps(
            record | {"scraped_at": scraped_at.isoformat()}, sort_keys=True
        )

    written_records = [record for text in texts for record in json.loads(text)]
    reloaded_records = collect_dicts(
        json_files.read_json_arrays(
            spark, VersionStore(spark, location).latest(), LISTING
        )
    )
    assert sorted(map(canonicalize, written_records)) == sorted(
        map(canonicalize, source_records)
    )
    assert sorted(map(canonicalize, reloaded_records)) == sorted(
        map(canonicalize, source_records)
    )


def test_malformed_json_array_is_read_as_single_payload(spark, tmp_path):
    # File "b" is deliberately truncated.
    for name, text in {
        "a": '[{"x": 1}, null]',
        "b": '[{"x": 2}, {"x',
        "c": "[]",
    }.items():
        (tmp_path / name).write_text(text)
    payloads = json_files.read_json_payloads(spark, str(tmp_path)).collect()
    assert len({row.record_id for row in payloads}) == 3
    assert '[{"x": 2}, {"x' in [row.payload for row in payloads]


def test_new_tables_are_empty_with_schema_and_import_is_idempotent(
    spark, tmp_path, location
):
    warehouse = Warehouse(spark, location)
    assert warehouse.tables() == {}
    warehouse.create_tables()
    assert warehouse.tables() == LAYER_BY_TABLE
    for table_name in LAYER_BY_TABLE:
        assert (
            warehouse.read(table_name).schema == TABLES[table_name]
            and warehouse.read(table_name).isEmpty()
        )
    image = {
        "id": 40,
        "ref_no": "A",
        "scraped_at": make_timestamp(),
        "image_url": "a.jpg",
    }
    data_dir = write_tables(tmp_path / "data", silver_images=[image])
    assert [import_history(warehouse, data_dir)["silver_images"] for _ in range(2)] == [
        1,
        0,
    ]
    assert_same_rows(warehouse.read("silver_images"), [image])


def test_small_multi_date_batch_is_written_in_parallel_with_ordered_ids(
    spark, location
):
    table_name = "silver_images"
    images = [
        {"ref_no": "A", "scraped_at": make_timestamp(3 * n), "image_url": str(n)}
        for n in range(40)
    ]
    warehouse = Warehouse(spark, location)
    warehouse.create_tables()
    dates = [image["scraped_at"].date() for image in images]
    warehouse.history(table_name).append(
        table(spark, table_name, images[::-1]).drop("id"), [], 1, dates
    )
    files = [file.name for file in Path(location).rglob("*.parquet")]
    assert len(files) == 40 and len({file.split("-")[1] for file in files}) == 3
    assert [
        int(row.image_url) for row in sorted(warehouse.read(table_name).collect())
    ] == [*range(40)]


@pytest.mark.parametrize("days", [[], [4], [0, 1, 3, 7, 8, 12, 20, 22, 29]])
def test_non_contiguous_date_filter_returns_only_requested_dates(spark, tmp_path, days):
    images = [
        {"ref_no": "A", "scraped_at": make_timestamp(n + 0.9), "image_url": str(n)}
        for n in range(30)
    ]
    warehouse = Warehouse.copy_of(spark, write_tables(tmp_path, silver_images=images))
    rows = (
        warehouse.history("silver_images")
        .read([make_timestamp(day).date() for day in days])
        .collect()
    )
    assert sorted(int(row.image_url) for row in rows) == days


def test_clearing_and_reloading_partition_in_copy_leaves_source_unchanged(
    spark, tmp_path
):
    table_name = "silver_images"
    images = [
        {"ref_no": "A", "scraped_at": make_timestamp(day), "image_url": "old"}
        for day in (0, 1)
    ]
    data_dir = write_tables(tmp_path, silver_images=images)
    warehouse = Warehouse.copy_of(spark, data_dir)
    history_table = warehouse.history(table_name)
    assert (
        history_table.replace_date(
            make_timestamp().date(), table(spark, table_name, []).drop("id"), []
        )
        == 0
    )
    history_table.append(
        table(spark, table_name, [images[0] | {"image_url": "new"}]).drop("id"), []
    )
    assert sorted(warehouse.read(table_name).select("id", "image_url").collect()) == [
        (2, "old"),
        (3, "new"),
    ]
    assert len(stored(data_dir, table_name)) == 2


def test_staging_scope_cleans_up_only_its_own_files(spark):
    def exists(staged_df):
        return StoragePath(spark, staged_df.inputFiles()[0]).exists()

    outer_df = stage(make_key_value_df(spark, a=1))
    intermediates = []
    with pytest.raises(OSError, match="lost"), staging_scope():
        threaded_df = run_concurrently(
            spark, lambda n: stage(make_key_value_df(spark, b=n)), [2]
        )[2]
        result_df = stage_result(
            spark, lambda: intermediates.append(stage(outer_df)) or intermediates[0]
        )
        assert (
            result_df.collect() == [("a", 1)]
            and exists(threaded_df)
            and not exists(intermediates[0])
        )
        raise OSError("lost")
    assert exists(outer_df) and not exists(threaded_df) and not exists(result_df)


def test_history_is_partitioned_by_date_and_reads_prune_partitions(spark, location):
    warehouse = Warehouse(spark, location)
    table_name = "silver_images"
    warehouse.create_tables()
    images = [
        {"ref_no": "A", "scraped_at": make_timestamp(day), "image_url": "a"}
        for day in (0, 0.5, 1, 2, 40)
    ]
    images_df = table(spark, table_name, images).drop("id")
    for num_tasks in (3, None):
        warehouse.history(table_name).append(images_df, [], num_tasks)
    assert warehouse.read(table_name).select("id").distinct().count() == 10
    partition_paths = Path(location).glob(f"silver/{table_name}/*/scrape_date=*")
    path_by_date = {path.name[-5:]: path for path in partition_paths}
    assert sorted(path_by_date) == ["03-01", "03-02", "03-03", "04-10"]
    for file in path_by_date["03-03"].glob("*.parquet"):
        # Deliberately corrupt the file so that any scan of this partition fails.
        file.write_bytes(b"no longer Parquet")
    row_counts = [
        warehouse.history(table_name).read([make_timestamp(day).date()]).count()
        for day in (0, 1, 3)
    ]
    assert row_counts == [4, 2, 0]


def test_ids_stay_unique_when_high_water_mark_is_not_recorded(spark, location):
    warehouse = Warehouse(spark, location)
    table_name = "silver_images"
    warehouse.create_tables()
    image_df = table(
        spark,
        table_name,
        [{"ref_no": "A", "scraped_at": make_timestamp(), "image_url": "a"}],
    ).drop("id")
    warehouse.history(table_name).append(image_df, [])
    StoragePath(spark, f"{location}/silver/{table_name}/{HIGHEST_ID}").create(
        "", overwrite=True
    )
    for batch_df in (image_df, image_df.limit(0), image_df):
        warehouse.history(table_name).append(batch_df, [])
    assert sorted(row.id for row in warehouse.read(table_name).collect()) == [1, 2, 3]


def test_sql_parameter_binding_prevents_injection(spark, tiny_dir):
    warehouse = Warehouse.copy_of(spark, tiny_dir)
    count_query = "SELECT count(*) FROM SILVER_SHIPPING WHERE destination_port = :port"
    ports = [row["destination_port"] for row in stored(tiny_dir, "silver_shipping")]
    assert (
        warehouse.scalar(count_query, {"port": "ST. ELVRIN'S"})
        == ports.count("ST. ELVRIN'S")
        > 0
    )
    assert warehouse.scalar(count_query, {"port": "x' OR '1' = '1"}) == 0
    empty_result_query = "SELECT 1 FROM gold_parts_summary WHERE 1 < :n"
    assert warehouse.scalar(empty_result_query, {"n": Decimal(2)}) is None
