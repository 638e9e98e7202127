"""Job output tables, stored as plain partitioned Parquet: ``<path>/version=N/batch_id=M``.

The latest version's folder holds exactly the current rows, so any Parquet reader can read it. An append adds a batch to
that version, and an overwrite creates the next one. Both write to ``_staged`` and then rename, so a failed job leaves
the table unchanged and replaying a batch is idempotent. No data is ever deleted.
"""

import uuid
from collections.abc import Collection, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayer.plans.joins import filter_by_keys, broadcast_or_salted_join
from assayer.plans.lineage import materialize
from assayer.sources.files import (
    new_shared_path,
    has_content,
    list_names,
    publish_folder,
)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: ``out_dir`` if given, otherwise a new path in the shared folder."""
    return str(out_dir) if out_dir else new_shared_path(spark, "results")


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the result table at ``path``."""
    return ResultTable(spark, path).read()


def stage_rows(df: DataFrame, path: str, page_rows: int = 20_000) -> str:
    """Write ``df`` to a new staging folder, hidden from readers of the table at ``path``, and return the folder."""
    staging_path = f"{path}/_staged/{uuid.uuid4().hex}"
    df.write.option("parquet.page.row.count.limit", page_rows).parquet(staging_path)
    return staging_path


class ResultTable:
    """A versioned, single-writer Parquet table at ``path``. Without ``schema``, each overwrite sets the schema.

    ``page_rows`` is the row limit of a Parquet page, the minimum that a key lookup in sorted data must read.
    A write with a ``batch_id`` that the table already contains is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        page_rows: int = 20_000,
    ):
        self.spark = spark
        self.page_rows = page_rows
        self.path = str(path)
        self._is_declared = schema is not None
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @property
    def folder(self) -> str:
        """The Parquet folder of the current version."""
        version = self._version()
        if version is None:
            raise FileNotFoundError(f"no table was committed at {self.path}")
        return f"{self.path}/version={version}"

    @property
    def schema(self) -> StructType:
        """The declared schema, or the schema of the stored data if none was declared."""
        if self._schema is None:
            self._schema = self.spark.read.parquet(
                self.folder, recursiveFileLookup=True
            ).schema
        return self._schema

    def exists(self) -> bool:
        """Check whether the table has a committed version."""
        return self._version() is not None

    def batch_ids(self) -> set[int]:
        """Return the batch IDs in the current version."""
        return set(self._numbers(self.folder, "batch_id")) if self.exists() else set()

    def has_batch(self, batch_id: int | None) -> bool:
        """Check whether the current version contains the batch. The cost does not grow with the number of batches."""
        return batch_id is not None and bool(self._batch_folders([batch_id]))

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self.read_folders([self.folder] if self.exists() else [])

    def read_batches(self, batch_ids: Collection[int]) -> DataFrame:
        """Read the given batches from the current version."""
        return self.read_folders(self._batch_folders(batch_ids))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read specific folders of the table, such as a staging folder."""
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def clear(self) -> Self:
        """Truncate the table, if it exists, by committing an empty version."""
        return self.replace(self.read_folders([])) if self.exists() else self

    def replace(self, df: DataFrame, batch_id: int | None = None) -> Self:
        """Overwrite the table with ``df``."""
        if not self.has_batch(batch_id):
            self.commit(self.stage(df), batch_id)
        return self

    def append(self, df: DataFrame, batch_id: int | None = None) -> Self:
        """Append ``df`` to the table. Missing columns are filled with null."""
        if not self.has_batch(batch_id):
            self.commit(
                stage_rows(self._conform(df), self.path, self.page_rows),
                batch_id,
                replaces=False,
            )
        return self

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        batch_id: int | None = None,
        keys: DataFrame | None = None,
    ) -> Self:
        """Upsert ``df``, replacing all existing rows that match its non-null keys, or those in ``keys`` if given.

        If all keys are new, this is an append. Parquet files are immutable, so any matching key rewrites the table.
        """
        if not self.exists() or self.has_batch(batch_id):
            return self.append(df, batch_id)
        existing_df = self.read()
        updates_df = self._conform(df)
        if keys is None:
            keys = updates_df = materialize(updates_df)
        upsert_keys = materialize(keys.select(*key_cols).distinct())
        if filter_by_keys(existing_df, upsert_keys, key_cols).isEmpty():
            return self.append(updates_df, batch_id)
        return self.replace(
            broadcast_or_salted_join(
                existing_df, upsert_keys, key_cols, "anti"
            ).unionByName(updates_df),
            batch_id,
        )

    def stage(self, df: DataFrame) -> str:
        """Stage an overwrite and return its folder. Readers do not see the data until it is committed."""
        if not self._is_declared:
            self._schema = df.schema
        return stage_rows(self._conform(df), self.path, self.page_rows)

    def commit(
        self, staging_path: str, batch_id: int | None = None, replaces: bool = True
    ) -> None:
        """Publish a staging folder as ``batch_id``, which defaults to the next batch ID."""
        version = self._version()
        version = 0 if version is None else version + replaces
        batch_id = (
            max(self.batch_ids(), default=-1) + 1 if batch_id is None else batch_id
        )
        publish_folder(
            self.spark,
            staging_path,
            f"{self.path}/version={version}/batch_id={batch_id}",
        )

    def unused_folders(self) -> list[str]:
        """List old versions and uncommitted staging folders, for a retention policy to clean up."""
        old_versions = sorted(
            set(self._numbers(self.path, "version")) - {self._version()}
        )
        staged_names = list_names(self.spark, f"{self.path}/_staged")
        return [f"{self.path}/version={n}" for n in old_versions] + [
            f"{self.path}/_staged/{name}" for name in staged_names
        ]

    def _conform(self, df: DataFrame) -> DataFrame:
        if self._schema is None and not self.exists():
            self._schema = df.schema
        if unknown_cols := [
            name for name in df.columns if name not in self.schema.names
        ]:
            raise ValueError(f"the table at {self.path} has no columns {unknown_cols}")
        null_cols = {
            name: F.lit(None) for name in self.schema.names if name not in df.columns
        }
        return df.withColumns(null_cols).to(self.schema.toNullable())

    def _version(self) -> int | None:
        versions_desc = sorted(self._numbers(self.path, "version"), reverse=True)
        return next(
            (
                n
                for n in versions_desc
                if has_content(self.spark, f"{self.path}/version={n}")
            ),
            None,
        )

    def _batch_folders(self, batch_ids: Collection[int]) -> list[str]:
        if not self.exists():
            return []
        version_folder = self.folder
        return [
            folder
            for n in sorted(batch_ids)
            if has_content(self.spark, folder := f"{version_folder}/batch_id={n}")
        ]

    def _numbers(self, folder: str, partition_col: str) -> list[int]:
        return [
            int(name.partition("=")[2])
            for name in list_names(self.spark, folder)
            if name.startswith(f"{partition_col}=")
        ]
