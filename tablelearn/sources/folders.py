"""Output folders on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablelearn.execution import resolve_hadoop_path, get_shared_dir, write_file
from tablelearn.functions.sql import quoted

log = logging.getLogger("tablelearn")

# Written after a table's data, so it also serves as a success marker.
_SCHEMA_FILE = "_schema.json"
# Marks a folder as job output, which allows jobs to overwrite its tables.
_JOB_FILE = "_job.json"


@dataclass(frozen=True)
class StorageFolder:
    """A folder that contains a Parquet table, small JSON documents or subfolders."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> StorageFolder:
        return StorageFolder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def write_table(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` to this folder as Parquet, overwriting any existing table, then read it back and return it."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.path)
        self.write_json(_SCHEMA_FILE, df.schema.jsonValue())
        return self.read_table()

    def has_table(self) -> bool:
        """Return whether ``write_table`` completed successfully in this folder."""
        return self.read_json(_SCHEMA_FILE) is not None

    def read_table(self) -> DataFrame:
        """Read the table using its saved schema, which preserves the columns even if the table is empty."""
        schema_json = self.read_json(_SCHEMA_FILE)
        if schema_json is None:
            raise FileNotFoundError(f"No complete table is stored in {self.path}")
        schema = StructType.fromJson(schema_json)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .selectExpr(*map(quoted, schema.names))
        )

    def exists(self) -> bool:
        fs, path = resolve_hadoop_path(self.spark, self.path)
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it does not exist."""
        fs, path = resolve_hadoop_path(self.spark, self.path)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def write_json(self, name: str, document: Any) -> None:
        write_file(
            self.spark, (self / name).path, json.dumps(document, indent=2).encode()
        )

    def read_json(self, name: str) -> Any:
        """Read a JSON document. Return None if it is missing or malformed, e.g. after an interrupted write."""
        fs, path = resolve_hadoop_path(self.spark, (self / name).path)
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def report(self, name: str, results: Any) -> None:
        """Log a job's results and write them to ``reports/<name>.json``.

        A DataFrame is collected to the driver, so it must be a small summary, such as one row per column or class.
        """
        if isinstance(results, DataFrame):
            results = [row.asDict() for row in results.collect()]
        log.info("%s: %s", name, json.dumps(results))
        (self / "reports").write_json(f"{name}.json", results)

    def read_report(self, name: str) -> Any:
        return (self / "reports").read_json(f"{name}.json")


def resolve_job_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> StorageFolder:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new folder in the shared scratch directory.

    A job only resumes from, reuses or overwrites earlier output when given the same ``output_dir``. A non-empty
    folder without the job marker file raises ``FileExistsError``, to avoid overwriting unrelated data.
    """
    folder = StorageFolder(
        spark,
        str(output_dir or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"),
    )
    if not (folder / _JOB_FILE).exists():
        if folder.names():
            raise FileExistsError(
                f"{folder.path} holds files that no job wrote; name a new or empty folder"
            )
        folder.write_json(_JOB_FILE, {"started_by": job_name})
    log.info("%s stores its output in %s", job_name, folder.path)
    return folder
