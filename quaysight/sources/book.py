"""A book of runs: which files make up each of several tables that belong together.

A run writes new folders and never touches old ones. Its tables take effect together, when one page that names
all of them is added to the book; readers go by the last page. A run that breaks off leaves the last page
in force, and of two runs that start from the same page only one can add the next.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame

from quaysight.sources.lake import Lake


class Book:
    def __init__(self, lake: Lake, name: str):
        self.lake = lake
        self.folder = f"{lake.root}/{name}"
        numbers = [int(f.removesuffix(".json")) for f in lake.names(f"{self.folder}/pages") if f.endswith(".json")]
        self.number = max(numbers, default=0)
        page = json.loads(lake._read_text(self._page(self.number))) if numbers else {}
        self.tables: dict[str, list[str]] = page.get("tables", {})
        self.facts: dict = page.get("facts", {})

    def _page(self, number: int) -> str:
        return f"{self.folder}/pages/{number:010d}.json"

    def write(self, rows: DataFrame, table: str, add: bool = False) -> DataFrame:
        """Write a table anew, or more rows of it, and return what was written. Readers see it once it is committed."""
        path = f"{self.folder}/{table}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        self.tables[table] = [*self.tables.get(table, []), path] if add else [path]
        return self.lake.spark.read.parquet(path)

    def write_parts(self, rows: DataFrame, table: str, by: str, add: bool = False) -> list[str]:
        """The same for each value of the column `by`, which becomes a part of the table; other parts stay. Returns the parts written.

        Rows of one value go to one task while they are few, and are split among tasks when they are many.
        """
        path = f"{self.folder}/{table}/{uuid.uuid4().hex}"
        rows.hint("rebalance", by).write.partitionBy(by).parquet(path)
        written = [name.split("=")[1] for name in self.lake.names(path) if "=" in name]
        for value in written:
            part, folder = f"{table}/{value}", f"{path}/{by}={value}"
            self.tables[part] = [*self.tables.get(part, []), folder] if add else [folder]
        return written

    def read(self, table: str) -> DataFrame | None:
        """The rows of a table, or None if there is none."""
        return self._open(self.tables.get(table, []))

    def read_parts(self, table: str, parts: list[str] | None = None) -> DataFrame | None:
        return self._open([p for x in (self.parts(table) if parts is None else parts) for p in self.tables.get(f"{table}/{x}", [])])

    def parts(self, table: str) -> list[str]:
        return sorted(t.split("/")[1] for t in self.tables if t.startswith(f"{table}/"))

    def _open(self, paths: list[str]) -> DataFrame | None:
        return self.lake.spark.read.parquet(*paths) if paths else None

    def commit(self, **facts) -> None:
        """Add a page that names all tables as they are now."""
        self.facts |= facts
        self.lake.create_text(self._page(self.number + 1), json.dumps({"tables": self.tables, "facts": self.facts}))
        self.number += 1
