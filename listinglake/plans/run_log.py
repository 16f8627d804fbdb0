"""Run log with the metrics, duration and outcome of each run or stage."""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.types import MapType

from listinglake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct
from listinglake.sources.storage import StoragePath
from listinglake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = struct(
    step=STRING,
    started_at=TIMESTAMP,
    seconds=DOUBLE,
    metrics=MapType(STRING, LONG),
    error=STRING,
)


@contextmanager
def logged(warehouse: Warehouse, step: str) -> Iterator[dict[str, int]]:
    """Yield a dictionary for a step's metrics, and write its log entry on success or failure."""
    metrics: dict[str, int] = {}
    entry = {
        "step": step,
        "started_at": datetime.now(timezone.utc).isoformat(),
        "error": None,
    }
    start_time = time.monotonic()
    try:
        yield metrics
    except BaseException as exc:
        entry["error"] = f"{type(exc).__name__}: {exc}"
        raise
    finally:
        line = json.dumps(
            {**entry, "seconds": time.monotonic() - start_time, "metrics": metrics}
        )
        log.info(line)
        (_folder(warehouse) / f"{uuid.uuid4().hex}.json").create(line)


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per run or stage; ``step`` is its mode or name and ``error`` is null on success."""
    return warehouse.spark.read.json(_folder(warehouse).path, RUN_LOG_SCHEMA)


def _folder(warehouse: Warehouse) -> StoragePath:
    return StoragePath(warehouse.spark, f"{warehouse.location}/run_log")
