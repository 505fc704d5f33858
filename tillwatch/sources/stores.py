"""Output tables with atomic overwrites and upserts on plain files.

Spark's overwrite mode deletes the existing table before writing the new one, so a failure loses both, and it
cannot merge into a table that it is reading. Here, each write goes to a new numbered directory and becomes visible
only once committed. Nothing is deleted, and readers never see a partial write. Concurrent writers are not supported.

Streaming sink tables are partitioned by a `slice_by` expression, such as the day. A merge then reads only the
partitions (slices) that its batch touches, regardless of table size or how late a row arrives. A slice that
accumulates too many writes is compacted automatically.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit, struct
from pyspark.sql.types import StructType

from tillwatch.errors import InputError
from tillwatch.operators.joins import join_lookup
from tillwatch.runtime import materialize
from tillwatch.sources.folders import HadoopPath

MAX_WRITES_PER_SLICE = 32
NUM_RANGE_PARTITIONS = 256

_WRITE = "write"
_SLICE = "slice"
_WITHDRAWN = "_withdrawn"
_REPLACE = "replace"
_APPEND = "append"
_UPSERT = "upsert"
_FOLD = "fold"
_LAYOUT_FILE = "_layout.json"
_COMMIT_FILE = "_COMMITTED"
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true"},
    "json": {"ignoreNullFields": "false"},
}


def partition_by_day(column: str) -> str:
    """Return a `slice_by` expression that partitions by the date in `column`, which the row key must determine."""
    return f"unix_date(to_date({column}))"


def partition_by_range(column: str, width: int) -> str:
    """Return a `slice_by` expression for ranges of `width` IDs, wrapping to cap the partition count for sparse IDs."""
    return f"pmod({column} div {width}, {NUM_RANGE_PARTITIONS})"


class _TableLayout(NamedTuple):
    """Table storage metadata, saved with every write so that readers need only the table path."""

    keys: Sequence[str]
    file_format: str
    partition_by: Sequence[str]
    slice_by: str | None = None
    fields: Sequence[dict] = ()
    writes_by_slice: Mapping[str, Sequence[str]] = {}


class StoredTable:
    """A Parquet, CSV or JSON table at `path`. `keys` are the merge key columns and must not contain nulls.

    `slice_by` is an integer SQL partition expression that must have the same value for all rows with the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        slice_by: str | None = None,
    ) -> None:
        self.path = path
        self._spark = spark
        self._keys = list(keys)
        self._layout = _TableLayout(keys, file_format, partition_by, slice_by)
        self._folder = HadoopPath(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._last_commit() is not None

    def live_folders(self) -> list[str]:
        """Return the write directories in the current snapshot, oldest first. All others are safe to delete."""
        if (last_commit := self._last_commit()) and (
            layout := self._layout_of(last_commit)
        ).slice_by:
            return sorted({last_commit}.union(*layout.writes_by_slice.values()))
        committed_dirs = [
            path.split("/")[0]
            for path in self._folder.find(f"{_WRITE}=*/{_COMMIT_FILE}")
        ]
        start = max(
            (
                index
                for index, name in enumerate(committed_dirs)
                if name.endswith(_REPLACE)
            ),
            default=0,
        )
        return committed_dirs[start:]

    def read(self) -> DataFrame:
        """Read the current snapshot. Raises `InputError` if no write has been committed."""
        return self._read(lit(True))

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows within the slices and first-key range of `rows`. The range enables min/max pruning."""
        key = col(self._keys[0])
        min_key, max_key, slices = rows.agg(
            F.min(key), F.max(key), collect_set(_build_partition_column(self._layout))
        ).first()
        return self._read(
            key.between(min_key, max_key), slices if self._layout.slice_by else None
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows, _REPLACE, self._layout)

    def append(self, rows: DataFrame) -> None:
        """Append `rows` without checking for existing keys."""
        self._write(rows, _APPEND, self._layout)

    def upsert(self, rows: DataFrame, covering: DataFrame | None = None) -> None:
        """Insert `rows`, replacing all stored rows with a matching key.

        Keys present in `covering` but not in `rows` are deleted by writing tombstones.
        """
        if covering is not None and self.exists():
            tombstones_df = covering.select(
                *self._keys, lit(True).alias(_WITHDRAWN)
            ).distinct()
            rows = rows.unionByName(
                tombstones_df.join(rows, self._keys, "left_anti"),
                allowMissingColumns=True,
            )
        self._write(rows, _UPSERT, self._layout)

    def insert_missing(self, rows: DataFrame) -> None:
        """Insert only the rows whose key is not already in the table."""
        if self.exists():
            rows = materialize(rows)
            rows = rows.join(self.read_near(rows), self._keys, "left_anti")
        self.append(rows)

    def upsert_newer(self, rows: DataFrame, order_cols: Sequence[str]) -> None:
        """Upsert only the rows that have a new key or are more recent than the stored row according to `order_cols`."""
        if self.exists():
            rows = materialize(rows)
            existing_df = self.read_near(rows).select(
                *self._keys, struct(*order_cols).alias("_stored")
            )
            is_newer = col("_stored").isNull() | (struct(*order_cols) > col("_stored"))
            rows = (
                rows.join(existing_df, self._keys, "left")
                .filter(is_newer)
                .drop("_stored")
            )
        self.upsert(rows)

    def compact(self) -> None:
        """Compact all writes into one to restore read performance after many merges."""
        self._write(self.read(), _REPLACE, self._layout_of(self._last_commit()))

    def _read(
        self, predicate: Column, slices: Iterable[str] | None = None
    ) -> DataFrame:
        if (last_commit := self._last_commit()) is None:
            raise InputError(f"no table has been written to {self.path}")
        layout = self._layout_of(last_commit)
        schema = StructType.fromJson({"fields": layout.fields}).add(_WRITE, "string")
        if layout.slice_by:
            manifest = layout.writes_by_slice
            slice_names = manifest if slices is None else manifest.keys() & slices
            data_dirs = sorted(
                f"{write}/{_SLICE}={name}"
                for name in slice_names
                for write in manifest[name]
            )
        else:
            data_dirs = self.live_folders()
        reader = self._spark.read.schema(schema).options(
            basePath=self.path, **_FORMAT_OPTIONS[layout.file_format]
        )
        rows = reader.load(
            [f"{self.path}/{data_dir}" for data_dir in data_dirs], layout.file_format
        ).filter(predicate)
        write_ids = sorted(
            {
                data_dir.split("/")[0].removeprefix(f"{_WRITE}=")
                for data_dir in data_dirs
            }
        )
        if any(write_id.endswith(_UPSERT) for write_id in write_ids[1:]):
            rows = _drop_superseded_rows(rows, layout.keys, first_write=write_ids[0])
        if _WITHDRAWN in schema.names:
            rows = rows.filter(col(_WITHDRAWN).isNull())
        return rows.select(*schema.names).drop(_WRITE, _WITHDRAWN)

    def _last_commit(self) -> str | None:
        newest_first = reversed(self._folder.find(f"{_WRITE}=*"))
        return next(
            (
                name
                for name in newest_first
                if self._folder.find(f"{name}/{_COMMIT_FILE}")
            ),
            None,
        )

    def _layout_of(self, write_dir: str) -> _TableLayout:
        return _TableLayout(
            **json.loads(self._folder.read_text(f"{write_dir}/{_LAYOUT_FILE}"))
        )

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        layout: _TableLayout,
        compacted_slices: Sequence[str] = (),
    ) -> None:
        last_commit = None if mode == _REPLACE else self._last_commit()
        prev_layout = (
            self._layout_of(last_commit)
            if last_commit
            else layout._replace(fields=(), writes_by_slice={})
        )
        merged_fields = {
            field["name"]: field
            for field in [*prev_layout.fields, *rows.schema.jsonValue()["fields"]]
        }
        layout = layout._replace(
            slice_by=prev_layout.slice_by, fields=list(merged_fields.values())
        )

        # Include uncommitted attempts so that a retry always writes to a new directory.
        write_numbers = [
            int(name.split("=")[1].split("-")[0])
            for name in self._folder.find(f"{_WRITE}=*")
        ]
        write_dir = f"{_WRITE}={max(write_numbers, default=0) + 1:010d}-{mode}"
        slice_cols = (
            {_SLICE: _build_partition_column(layout)} if layout.slice_by else {}
        )
        writer = rows.withColumns(slice_cols).write.partitionBy(
            *slice_cols, *layout.partition_by
        )
        writer.options(**_FORMAT_OPTIONS[layout.file_format]).save(
            f"{self.path}/{write_dir}", layout.file_format
        )

        manifest = {
            name: writes
            for name, writes in prev_layout.writes_by_slice.items()
            if name not in compacted_slices
        }
        for name in (
            path.rpartition("=")[2]
            for path in self._folder.find(f"{write_dir}/{_SLICE}=*")
        ):
            manifest[name] = [*manifest.get(name, ()), write_dir]
        self._folder.write_text(
            f"{write_dir}/{_LAYOUT_FILE}",
            json.dumps(layout._replace(writes_by_slice=manifest)._asdict()),
        )
        self._folder.write_text(f"{write_dir}/{_COMMIT_FILE}", "")

        if slices_to_compact := [
            name
            for name, writes in manifest.items()
            if len(writes) > MAX_WRITES_PER_SLICE
        ]:
            self._write(
                self._read(lit(True), slices_to_compact),
                _FOLD,
                layout,
                slices_to_compact,
            )


def _build_partition_column(layout: _TableLayout) -> Column:
    return expr(f"coalesce(string({layout.slice_by or 'NULL'}), 'none')")


def _drop_superseded_rows(
    rows: DataFrame, keys: Sequence[str], first_write: str
) -> DataFrame:
    """Drop rows that were replaced by a later upsert of the same key."""
    write_id = col(_WRITE)
    upserts_df = rows.filter(write_id.endswith(_UPSERT) & (write_id > first_write))
    latest_upserts_df = upserts_df.groupBy(*keys).agg(F.max(write_id).alias("_latest"))
    return join_lookup(rows, latest_upserts_df, keys, "left").filter(
        write_id >= coalesce("_latest", write_id)
    )
