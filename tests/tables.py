"""Write small hand-built tables as Parquet folders that both engines read."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq


def write_tables(folder: str, tables: dict[str, pa.Table]) -> str:
    """Write each table as ``<folder>/<name>.parquet`` and return ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


def write_parts(folder: str, name: str, table: pa.Table, parts: list[list[int]]) -> list[str]:
    """Write the rows of ``table`` at each index list as ``<name>-<i>.parquet`` files."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, idx in enumerate(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths
