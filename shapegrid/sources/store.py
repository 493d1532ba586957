"""A directory-based table store with atomic multi-table commits.

Spark writes each new table segment to its own directory. A versioned JSON manifest under
``_commits`` then lists the directories of every table, so changes are published atomically and
a failed job leaves no partial output visible. Data is never overwritten or deleted.

Only one writer is supported at a time. A second writer fails if its commit version already exists, but
simultaneous commits are only detected on file systems whose rename never overwrites, such as HDFS.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from shapegrid.runtime import create_local_df
from shapegrid.sources.folders import Folder

# When an append takes a table past this many directories, the smaller half of them are compacted.
MAX_FOLDERS = 32

# Small Parquet pages let filters on the sort columns skip most of a file.
_PAGE_ROWS = 1024

# Larger metadata values, such as a model, are written once; later commits reference that commit's version.
_MAX_REPEATED_BYTES = 512


@dataclass(frozen=True)
class TableSegment:
    """Data directories, relative to the store root, with their read schema and per-file sort order."""

    folders: tuple[str, ...]
    schema: StructType
    format: str = "parquet"
    order: tuple[str, ...] = ()

    def select(self, *columns: str) -> TableSegment:
        order = self.order if set(self.order) <= set(columns) else ()
        return replace(
            self,
            schema=StructType([self.schema[name] for name in columns]),
            order=order,
        )

    def drop(self, *columns: str) -> TableSegment:
        return self.select(*(name for name in self.schema.names if name not in columns))

    def ending_in(self, suffixes: tuple[str, ...]) -> TableSegment:
        """Select the partitions written by :meth:`Store.stage_by` whose value ends with one of ``suffixes``."""
        return replace(
            self,
            folders=tuple(name for name in self.folders if name.endswith(suffixes)),
        )

    def __sub__(self, other: TableSegment) -> TableSegment:
        excluded = set(other.folders)
        return replace(
            self, folders=tuple(name for name in self.folders if name not in excluded)
        )

    def __add__(self, other: TableSegment) -> TableSegment:
        """Union two segments and merge their schemas. Columns missing from a segment are read as null."""
        fields = {field.name: field for field in self.schema}
        for field in other.schema:
            existing_type = fields.setdefault(
                field.name, StructField(field.name, field.dataType)
            ).dataType
            if existing_type.simpleString() != field.dataType.simpleString():
                raise ValueError(
                    f"{field.name} is stored as {existing_type.simpleString()}, not {field.dataType.simpleString()}"
                )
        schema = StructType(list(fields.values()))
        return TableSegment(
            self.folders + other.folders, schema, self.format, self.order or other.order
        )

    @classmethod
    def from_json(cls, entry: dict) -> TableSegment:
        schema = StructType.fromJson(entry["schema"])
        return cls(
            tuple(entry["folders"]),
            schema,
            entry["format"],
            tuple(entry.get("order", ())),
        )

    def to_json(self) -> dict:
        return {
            "folders": self.folders,
            "schema": self.schema.jsonValue(),
            "format": self.format,
            "order": self.order,
        }


class Store:
    """A snapshot of tables and metadata (``notes``), loaded on open and updated only by this instance's commits.

    A ``hidden`` store writes under ``_data``, which plain file readers of the same directory ignore.
    """

    def __init__(self, spark: SparkSession, path: str, hidden: bool = False) -> None:
        self.spark = spark
        self._data = "_data" if hidden else "data"
        self.folder = Folder(spark, path)
        self.version = self._latest_version()
        manifest = (
            self.folder.read_json(_commit_name(self.version))
            if self.version
            else {"tables": {}, "notes": {}}
        )
        self._noted_in: dict[str, int] = manifest.get("noted_in", {})
        self.notes: dict = manifest["notes"]
        for key in self._noted_in.keys() - self.notes.keys():
            self.notes[key] = self.folder.read_json(_commit_name(self._noted_in[key]))[
                "notes"
            ][key]
        self.tables = {
            name: TableSegment.from_json(entry)
            for name, entry in manifest["tables"].items()
        }

    def has(self, table: str) -> bool:
        """Return whether the table exists and has at least one data directory."""
        return table in self.tables and bool(self.tables[table].folders)

    def read(self, table: str | TableSegment, or_empty: str | None = None) -> DataFrame:
        """Read a committed table or a staged segment. Pass a schema as ``or_empty`` if the table may not exist yet."""
        segment = self.tables.get(table) if isinstance(table, str) else table
        if segment is None and or_empty is None:
            raise FileNotFoundError(f"{self.folder.path} holds no table {table!r}")
        if segment is None or not segment.folders:
            return create_local_df(
                self.spark, [], segment.schema if segment else or_empty
            )
        return (
            self.spark.read.schema(segment.schema)
            .format(segment.format)
            .load([self.folder / name for name in segment.folders])
        )

    def stage(
        self,
        df: DataFrame,
        label: str,
        format: str = "parquet",
        order: Sequence[str] = (),
        page_rows: int = 0,
    ) -> TableSegment:
        """Write a DataFrame as a staged segment, invisible to readers until committed.

        Each file is sorted by ``order`` to enable data skipping for filters on those columns.
        ``page_rows`` sets the Parquet page row limit, and thus the skipping granularity, for presorted input.
        """
        staging_dir = self._new_name(label)
        writer = df.sortWithinPartitions(*order).write if order else df.write
        if order or page_rows:
            writer = writer.option(
                "parquet.page.row.count.limit", page_rows or _PAGE_ROWS
            )
        writer.format(format).save(self.folder / staging_dir)
        return TableSegment((staging_dir,), df.schema, format, tuple(order))

    def stage_by(
        self, df: DataFrame, label: str, partition_expr: str, order: Sequence[str] = ()
    ) -> dict[str, TableSegment]:
        """Stage a DataFrame in one pass, with one segment per value of the SQL expression ``partition_expr``."""
        staging_dir = self._new_name(label)
        sorted_df = df.selectExpr(
            "*", f"{partition_expr} AS outcome"
        ).sortWithinPartitions("outcome", *order)
        writer = (
            sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS)
            if order
            else sorted_df.write
        )
        writer.partitionBy("outcome").parquet(self.folder / staging_dir)
        partition_dirs = [
            name
            for name in self.folder.names(staging_dir)
            if name.startswith("outcome=")
        ]
        return {
            name.removeprefix("outcome="): TableSegment(
                (f"{staging_dir}/{name}",), df.schema, order=tuple(order)
            )
            for name in partition_dirs
        }

    def stage_split(
        self,
        df: DataFrame,
        label: str,
        partition_expr: str,
        partition_values: Sequence[str],
        order: Sequence[str] = (),
    ) -> list[TableSegment]:
        """Run :meth:`stage_by` and return a segment, possibly empty, for each of ``partition_values`` in order."""
        segments = self.stage_by(df, label, partition_expr, order)
        return [
            segments.get(value, TableSegment((), df.schema))
            for value in partition_values
        ]

    def stage_screened(
        self, df: DataFrame, label: str, order: Sequence[str] = ()
    ) -> list[TableSegment]:
        """Stage a DataFrame in one pass as two segments: accepted rows (null ``reason``) and rejected rows."""
        partition_expr = "if(reason IS NULL, 'accepted', 'rejected')"
        return self.stage_split(
            df, label, partition_expr, ["accepted", "rejected"], order
        )

    def commit(
        self,
        append: Mapping[str, TableSegment] | None = None,
        replace: Mapping[str, TableSegment] | None = None,
        notes: Mapping[str, object] | None = None,
        start_over: bool = False,
    ) -> None:
        """Atomically publish staged segments and metadata. ``start_over`` omits all previous tables and metadata."""
        tables = {**({} if start_over else self.tables), **(replace or {})}
        for name, segment in (append or {}).items():
            tables[name] = (
                self._compacted(tables[name] + segment, name)
                if name in tables
                else segment
            )
        updates = dict(notes or {})
        version = self.version + 1
        notes = {**({} if start_over else self.notes), **updates}
        note_refs = {
            key: ref
            for key, ref in self._noted_in.items()
            if key in notes and key not in updates
        }
        inline_notes = {
            key: note for key, note in notes.items() if key not in note_refs
        }
        note_refs |= {
            key: version
            for key, note in inline_notes.items()
            if len(json.dumps(note)) > _MAX_REPEATED_BYTES
        }
        entries = {name: segment.to_json() for name, segment in tables.items()}
        self.folder.write_json(
            _commit_name(version),
            {"tables": entries, "notes": inline_notes, "noted_in": note_refs},
        )
        self.version, self.tables, self.notes, self._noted_in = (
            version,
            tables,
            notes,
            note_refs,
        )

    def unused_folders(self) -> list[str]:
        """List orphaned directories (replaced or never committed). They are safe to delete once no job is running."""
        referenced = {
            name.partition("/outcome=")[0]
            for segment in self.tables.values()
            for name in segment.folders
        }
        data_dirs = [
            f"{root}/{name}"
            for root in ("data", "_data")
            for name in self.folder.names(root)
        ]
        return [self.folder / name for name in data_dirs if name not in referenced]

    def show(
        self, segment: TableSegment | None, target_dir: str
    ) -> TableSegment | None:
        """Move a staged segment to the subdirectory ``target_dir``. Existing content moves to an orphaned directory."""
        if self.folder.exists(target_dir):
            self.folder.move(target_dir, self._new_name("replaced"))
        if segment is None:
            return None
        self.folder.move(*segment.folders, target_dir)
        return TableSegment((target_dir,), segment.schema, segment.format)

    def _compacted(self, table: TableSegment, label: str) -> TableSegment:
        """Compact a table above ``MAX_FOLDERS``, merging only its smaller directories to limit write amplification."""
        if len(table.folders) <= MAX_FOLDERS:
            return table
        dirs_by_size = sorted(table.folders, key=self.folder.size, reverse=True)
        to_compact = replace(table, folders=tuple(dirs_by_size[MAX_FOLDERS // 2 :]))
        return (
            table
            - to_compact
            + self.stage(self.read(to_compact), label, table.format, table.order)
        )

    def _new_name(self, label: str) -> str:
        return f"{self._data}/{self.version + 1:06d}-{label}-{uuid.uuid4().hex[:12]}"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, stride = 0, 1
        while stride:
            if self.folder.exists(_commit_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


def publish(df: DataFrame, path: str, table: str, format: str = "parquet") -> DataFrame:
    """Replace ``table`` in the store at ``path`` with ``df`` and return the committed table."""
    store = Store(df.sparkSession, path)
    store.commit(replace={table: store.stage(df, table, format)})
    return store.read(table)


def publish_split(
    df: DataFrame, path: str, condition: str, pass_table: str, fail_table: str
) -> Store:
    """Replace ``pass_table`` with the rows matching ``condition`` and ``fail_table`` with the rest, in one commit."""
    store = Store(df.sparkSession, path)
    segments = store.stage_split(
        df,
        pass_table,
        f"if({condition}, '{pass_table}', '{fail_table}')",
        [pass_table, fail_table],
    )
    store.commit(replace=dict(zip([pass_table, fail_table], segments, strict=True)))
    return store


def _commit_name(version: int) -> str:
    return f"_commits/{version:010d}.json"
