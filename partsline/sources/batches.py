"""Tables that grow batch by batch, where a batch counts only once it is complete.

Every batch is a folder of its own under ``data``.  When all its files are written, an empty file with the batch's name
under ``commits`` makes it part of the table.  A run that stops half-way therefore leaves the table as it was, and a batch
whose name is there already is not added again.  A batch may also replace all earlier ones: readers go over to the new
version at once, and files that they still read stay in place.  One job at a time may write to a table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partsline.sources.csv_io import read_csv, write_csv


@dataclass(frozen=True)
class BatchTable:
    """A table of Parquet or CSV files in the folder ``path``."""

    spark: SparkSession
    path: str
    schema: T.StructType
    fmt: str = "parquet"

    def _file(self, *names: str):
        """The file system of the table, and a path in it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *names]))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def commits(self) -> list[str]:
        """Names of the batches in the table, in order; those before the last full version are left out."""
        files, folder = self._file("commits")
        if not files.exists(folder):
            return []
        names = sorted(status.getPath().getName() for status in files.listStatus(folder))
        names = [name for name in names if not name.startswith((".", "_"))]
        full = [place for place, name in enumerate(names) if "-full-" in name]
        return names[full[-1]:] if full else names

    def has(self, batch: str) -> bool:
        """Whether a batch of this name was added since the last full version, or is that version."""
        return any(name.split("-", 2)[2].rpartition("-")[0] == batch for name in self.commits())

    def read(self) -> DataFrame:
        """All rows; none before the first batch."""
        folders = [f"{self.path}/data/{name}" for name in self.commits()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        if self.fmt == "csv":
            return read_csv(self.spark, folders, names=self.schema.fieldNames(), header=False)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Add rows.  A named batch that is in the table already changes nothing."""
        if batch is None or not self.has(batch):
            self._write(rows, "add", batch)

    def replace(self, rows: DataFrame, batch: str | None = None) -> None:
        """Put a new full version in the place of all rows; ``rows`` may come from the table itself."""
        self._write(rows, "full", batch)

    def _write(self, rows: DataFrame, kind: str, batch: str | None) -> None:
        before = self.commits()
        number = int(before[-1].split("-", 1)[0]) + 1 if before else 1
        name = f"{number:08d}-{kind}-{batch or 'batch'}-{uuid.uuid4().hex}"
        target = f"{self.path}/data/{name}"
        rows = rows.select(*self.schema.fieldNames())
        if self.fmt == "csv":
            if not before:
                self._write_header()
            write_csv(rows, target, mode="errorifexists", header=False)
        else:
            rows.write.parquet(target)
        self._commit(name)

    def _commit(self, name: str) -> None:
        files, commit = self._file("commits", name)
        files.mkdirs(commit.getParent())
        if not files.createNewFile(commit):
            raise RuntimeError(f"could not commit {commit}")

    def _write_header(self) -> None:
        """The column names of a CSV table, in a file of their own before the data."""
        header = self.spark.range(1).coalesce(1).select(*[F.lit(name).alias(name) for name in self.schema.fieldNames()])
        write_csv(header, f"{self.path}/header", mode="overwrite", header=False)
