"""Tables kept current by a stream, rewritten only where a batch changes them.

A table's rows are dealt into units, such as the days of its time column. Each
batch writes new copies of the units that it changes, of one or more tables, and
then one manifest that names the current folder of every unit. Readers follow the
newest complete manifest, so they see all of a batch or none of it. The manifest
also names the last batch, so a repeated one changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.sources import versions

UNIT = "unit"
MANIFEST = "table string, unit string, folder string, batch long"


def day_unit(time: Column) -> Column:
    """The day of a time as text; rows without time come last in text order too."""
    return F.coalesce(F.date_format(time, "yyyy-MM-dd"), F.lit("none"))


class UnitStore:
    """The tables under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        manifest = versions.read_latest(spark, f"{path}/manifest", MANIFEST)
        rows = manifest.collect() if manifest is not None else []
        self.folders = {(row["table"], row["unit"]): row["folder"] for row in rows}
        self.batch = max((row["batch"] for row in rows), default=-1)

    def read(self, table: str, schema: str, units: Iterable[str] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its units, with their ``unit``."""
        wanted = None if units is None else set(units)
        folders = [folder for (name, unit), folder in self.folders.items()
                   if name == table and (wanted is None or unit in wanted)]
        if not folders:
            return self.spark.createDataFrame([], f"{schema}, {UNIT} string")
        return (self.spark.read.schema(f"{schema}, {UNIT} string").option("basePath", f"{self.path}/{table}")
                .parquet(*[f"{self.path}/{table}/{folder}" for folder in folders]).drop("write"))

    def publish(self, batch: int, changed: dict[str, tuple[DataFrame, Iterable[str]]]) -> None:
        """Write the changed units of each table and make them current together.

        Each unit must have rows, as a unit is never emptied.
        """
        for table, (rows, units) in changed.items():
            write = f"write={uuid.uuid4().hex[:12]}"
            units = list(units)
            # As many tasks as units, so that a task does not grow with their number.
            rows.repartition(max(1, len(units)), UNIT).write.partitionBy(UNIT).parquet(f"{self.path}/{table}/{write}")
            self.folders.update({(table, unit): f"{write}/{UNIT}={unit}" for unit in units})
        self.batch = batch
        rows = [(table, unit, folder, batch) for (table, unit), folder in self.folders.items()]
        versions.write_version(self.spark.createDataFrame(rows, MANIFEST).coalesce(1), f"{self.path}/manifest")
