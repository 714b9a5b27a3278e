"""Publishing datasets into layer namespaces of the session catalog.

Each layer is a database named after it (upper-cased, no prefix), created
if missing with its files under the warehouse folder. Views are stored SQL
over stored tables or views, so they always show current data; tables are
replaced, never appended, on republish: each publish writes a new version
folder under the warehouse folder and repoints the catalog entry at it.

The session catalog may end with its session. `keep` therefore stores the
definitions of all objects beside the tables, and `restore` publishes them
again from there, without computing anything.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.session import path_status

DEFINITIONS = "seq bigint, place int, name string, layer string, kind string, definition string"


@dataclass
class Publisher:
    spark: SparkSession
    warehouse: str
    published: list[tuple[str, str, str]] = field(default_factory=list)
    paths: dict[tuple[str, str], str] = field(default_factory=dict)
    views: dict[tuple[str, str], str] = field(default_factory=dict)

    def ensure_layer(self, layer: str) -> str:
        layer = layer.upper()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.warehouse}/{layer.lower()}'"
        )
        return layer

    def table_path(self, layer: str, name: str) -> str:
        """Where the current version of `layer.name` published here lives."""
        return self.paths[(layer.upper(), name)]

    def table(self, df: DataFrame, layer: str, name: str) -> str:
        """Replace `layer.name` with the rows of `df`; returns the qualified name.

        Each publish writes a new version folder and repoints the catalog
        entry at it; earlier versions stay on storage untouched.
        """
        layer = self.ensure_layer(layer)
        path = f"{self.warehouse}/{layer.lower()}/{name}/v-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").option("path", path).saveAsTable(f"{layer}.{name}")
        self.paths[(layer, name)] = path
        self._record(name, layer, "table")
        return f"{layer}.{name}"

    def view(self, sql: str, layer: str, name: str) -> str:
        """Create or replace the stored view `layer.name` as `sql`."""
        layer = self.ensure_layer(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {sql}")
        self.views[(layer, name)] = sql
        self._record(name, layer, "view")
        return f"{layer}.{name}"

    def _record(self, name: str, layer: str, kind: str) -> None:
        self.published = [p for p in self.published if p[0] != name] + [(name, layer, kind)]

    def objects(self) -> DataFrame:
        """The objects published by this publisher: name, layer and kind."""
        return self.spark.createDataFrame(self.published, "name string, layer string, kind string")

    def _definitions(self) -> DataFrame | None:
        path = f"{self.warehouse}/definitions"
        return self.spark.read.schema(DEFINITIONS).parquet(path) if path_status(self.spark, path) else None

    def keep(self) -> None:
        """Store the definitions of all objects published here, in their order, as the current ones."""
        stored = self._definitions()
        seq = 1 + (stored.agg(F.max("seq")).first()[0] if stored else 0)
        rows = [
            (seq, place, name, layer, kind, (self.paths if kind == "table" else self.views)[(layer, name)])
            for place, (name, layer, kind) in enumerate(self.published)
        ]
        self.spark.createDataFrame(rows, DEFINITIONS).coalesce(1).write.mode("append").parquet(f"{self.warehouse}/definitions")

    def restore(self) -> None:
        """Publish the objects of the latest `keep` again; their rows stay as they are."""
        stored = self._definitions()
        latest = stored.where(F.col("seq") == stored.agg(F.max("seq")).first()[0]).orderBy("place").collect()
        for row in latest:
            layer = self.ensure_layer(row["layer"])
            if row["kind"] == "view":
                self.view(row["definition"], layer, row["name"])
                continue
            self.spark.sql(f"DROP TABLE IF EXISTS {layer}.{row['name']}")
            self.spark.catalog.createTable(f"{layer}.{row['name']}", path=row["definition"], source="parquet")
            self.paths[(layer, row["name"])] = row["definition"]
            self._record(row["name"], layer, "table")
