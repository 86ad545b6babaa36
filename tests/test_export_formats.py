"""End to end from the export's own file formats: the extracts written as headerless `;`
text, multi-line JSON arrays and `,`/`;` text with headers build exactly the tables the
Parquet extracts build."""

from __future__ import annotations

import json
import tempfile
from decimal import Decimal
from pathlib import Path

from almacen.jobs.refresh import LAYER_JOBS, warehouse_full_refresh
from almacen.jobs.warehouse import Warehouse
from almacen.sources.readers import EXPORT_FORMATS, read_raw
from almacen.sources.schemas import RAW_TABLES
from tests.conftest import as_bag


def _json_value(value):
    return float(value) if isinstance(value, Decimal) else str(value)


def _write_export(spark, source_dir: str, target: Path) -> None:
    for table in RAW_TABLES:
        kind, sep = EXPORT_FORMATS[table]
        rows = read_raw(spark, source_dir, table)
        if kind == "json":
            folder = target / f"{table}.json"
            folder.mkdir()
            with open(folder / "part-0.json", "w") as out:
                json.dump([r.asDict() for r in rows.collect()], out, indent=1, default=_json_value)
            continue
        (
            rows.write.option("sep", sep)
            .option("header", kind == "csv")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .csv(str(target / f"{table}.csv"))
        )


def test_export_formats_build_the_same_warehouse(spark, small_dir):
    target = Path(tempfile.mkdtemp(prefix="almacen-export-"))
    _write_export(spark, small_dir, target)
    from_text = warehouse_full_refresh(spark, str(target), fmt="export").collect()
    from_parquet = warehouse_full_refresh(spark, small_dir).collect()
    assert sorted(tuple(r) for r in from_text) == sorted(tuple(r) for r in from_parquet)
    text_wh, parquet_wh = Warehouse(spark, str(target)), Warehouse(spark, small_dir)
    for layer, names in LAYER_JOBS.items():
        for name in names:
            a, b = text_wh.read(layer, name), parquet_wh.read(layer, name)
            assert as_bag(a.select(sorted(a.columns)).collect()) == as_bag(b.select(sorted(b.columns)).collect()), name
