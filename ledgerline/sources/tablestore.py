"""Versioned Parquet tables with all-or-nothing commits across several tables.

Plain Parquet folders have no transactions: overwriting one in place exposes
a half-written table and a failed job can leave a mix.  Here every write goes
to a fresh, never-reused data folder, and a commit then publishes a small
JSON manifest (table -> data folders) as version N under ``_log/``.  The
manifest is written under a temporary name and renamed into place, so a
version is visible only once complete; readers take the newest version.
Replacing a table points it at its new folder; appending adds a folder.
Several tables committed together appear together.  Nothing is ever deleted
here: earlier versions stay readable until an operator prunes them.

One writer per store at a time is assumed (as with a nightly load); a second
writer racing for the same version fails on the rename instead of
overwriting.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import checkpoint_dir, together

_VERSION_FILE = re.compile(r"^(\d{12})\.json$")


class SchemaMismatch(ValueError):
    """A frame's columns do not match a table's fixed schema."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match ``df`` to a fixed schema by column name, refusing missing or extra columns.

    Columns are reordered by name and up-cast where that is safe; any other
    difference raises before anything is written.
    """
    expected = [f.name for f in schema.fields]
    missing = sorted(set(expected) - set(df.columns))
    extra = sorted(set(df.columns) - set(expected))
    if missing or extra:
        raise SchemaMismatch(f"missing columns {missing}, unexpected columns {extra}")
    return df.to(schema)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's written tables, inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/ledgerline-{purpose}-{uuid.uuid4().hex}"


def spooled(df: DataFrame, purpose: str, reader: SparkSession | None = None) -> DataFrame:
    """``df`` computed once into a scratch folder of Parquet files.

    For wide rows that several plans read: each reads only the columns it
    needs, while a checkpoint is read row by row as a whole.  ``reader`` is the
    session that the later plans run in (default: that of ``df``).
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class TableChange:
    """The data folders whose rows a version added to a table and removed from it."""

    version: int
    added: list[str]
    removed: list[str]


class TableStore:
    """A folder of versioned tables; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[int, dict] = {}
        self._highest: dict[str, list] = {}

    # -- file system --------------------------------------------------------
    def _hadoop_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, hpath):
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self) -> list[int]:
        log = self._hadoop_path(f"{self.root}/_log")
        fs = self._fs(log)
        if not fs.exists(log):
            return []
        found = []
        for status in fs.listStatus(log):
            match = _VERSION_FILE.match(status.getPath().getName())
            if match:
                found.append(int(match.group(1)))
        return sorted(found)

    def _read_text(self, path: str) -> str:
        hpath = self._hadoop_path(path)
        stream = self._fs(hpath).open(hpath)
        try:
            jvm = self.spark.sparkContext._jvm
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _publish_text(self, path: str, text: str) -> None:
        final = self._hadoop_path(path)
        fs = self._fs(final)
        temp = self._hadoop_path(f"{self.root}/_log/.pending-{uuid.uuid4().hex}")
        out = fs.create(temp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.exists(final) or not fs.rename(temp, final):
            raise RuntimeError(f"version {path} was published by another writer")

    # -- reading ------------------------------------------------------------
    def latest_version(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def manifest(self, version: int | None = None) -> dict[str, list[str]]:
        version = self.latest_version() if version is None else version
        return {name: list(paths) for name, paths in self._contents(version)["tables"].items()}

    def _contents(self, version: int | None) -> dict:
        if version is None:
            return {"tables": {}}
        if version not in self._cache:
            self._cache[version] = json.loads(
                self._read_text(f"{self.root}/_log/{version:012d}.json"))
        return self._cache[version]

    def tables(self) -> list[str]:
        return sorted(self.manifest())

    def read(self, table: str, schema: T.StructType | None = None,
             version: int | None = None) -> DataFrame:
        paths = self.manifest(version).get(table)
        if not paths:
            raise KeyError(f"table {table!r} is not in the store at {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def highest(self, columns: Mapping[str, str]) -> dict[str, int]:
        """The largest value of one bigint column per table, 0 without rows.

        The next published version records the answer with the last data folder
        it covers, so a later call reads only the folders added since.
        """
        version = self.latest_version()
        folders, known = self.manifest(version), self._contents(version).get("highest", {})
        top, unread = {}, []
        for table, column in columns.items():
            paths = folders.get(table, [])
            value, through = known.get(f"{table}.{column}", (0, None))
            covered = paths.index(through) + 1 if through in paths else 0
            top[table] = value if covered else 0
            if paths[covered:]:
                unread.append(
                    self.spark.read.schema(f"`{column}` bigint").parquet(*paths[covered:])
                    .agg(F.max(column).alias("top")).select(F.lit(table).alias("table"), "top"))
        for row in reduce(DataFrame.unionAll, unread).collect() if unread else ():
            top[row["table"]] = max(top[row["table"]], row["top"] or 0)
        self._highest.update({f"{table}.{column}": [top[table], folders[table][-1]]
                              for table, column in columns.items() if folders.get(table)})
        return top

    def changes(self, table: str, since: int) -> list[TableChange]:
        """What each version after ``since`` changed in ``table``, oldest first.

        A replaced table counts as all its rows removed and the new ones added,
        unless the writer stated what it removed.
        """
        found, before = [], self.manifest(since).get(table, [])
        for version in (v for v in self._versions() if v > since):
            after, stated = self.manifest(version).get(table, []), self._contents(version).get("removed", {})
            if after[:len(before)] == before:
                change = TableChange(version, after[len(before):], [])
            elif table in stated:
                change = TableChange(version, [], stated[table])
            else:
                change = TableChange(version, after, before)
            if change.added or change.removed:
                found.append(change)
            before = after
        return found

    def stored_bytes(self, table: str) -> int:
        """Size of the data folders that the latest version lists for ``table``."""
        paths = map(self._hadoop_path, self.manifest()[table])
        return sum(self._fs(path).getContentSummary(path).getLength() for path in paths)

    # -- writing ------------------------------------------------------------
    def stage(self, tables: Mapping[str, DataFrame],
              schemas: Mapping[str, T.StructType] | None = None) -> dict[str, str]:
        """Write frames to fresh data folders without publishing them; return the folders.

        Frames are conformed to their fixed schema first (columns matched by
        name); a frame that does not fit is refused before anything is written.
        They are written at the same time, as small tables leave most cores idle.
        """
        schemas = dict(schemas or {})
        conformed = {name: (conform(df, schemas[name]) if name in schemas else df)
                     for name, df in tables.items()}
        written = {name: f"{self.root}/data/{name}/{uuid.uuid4().hex}" for name in conformed}

        def write(name: str) -> None:
            conformed[name].write.mode("errorifexists").parquet(written[name])

        together(self.spark, *[partial(write, name) for name in written])
        return written

    def read_staged(self, path: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def publish(self, replaced: Mapping[str, str | list[str]] | None = None,
                appended: Mapping[str, str] | None = None,
                removed: Mapping[str, list[str]] | None = None) -> int:
        """Publish staged folders as one new version: all of them become visible at once.

        ``removed`` names, for replaced tables that only lost rows, the folders
        that hold those rows, so that ``changes`` need not compare the tables.
        """
        replaced, appended = dict(replaced or {}), dict(appended or {})
        latest = self.latest_version()
        version = (latest or 0) + 1
        current = self.manifest(latest) if latest is not None else {}
        for name, path in replaced.items():
            current[name] = [path] if isinstance(path, str) else list(path)
        for name, path in appended.items():
            current[name] = current.get(name, []) + [path]
        highest = {**self._contents(latest).get("highest", {}), **self._highest}
        self._publish_text(f"{self.root}/_log/{version:012d}.json", json.dumps(
            {"version": version, "tables": current, "highest": highest, "removed": dict(removed or {})},
            sort_keys=True))
        return version

    def commit(self, replace: Mapping[str, DataFrame] | None = None,
               append: Mapping[str, DataFrame] | None = None,
               schemas: Mapping[str, T.StructType] | None = None) -> int:
        """Write the given tables and publish them together as one new version.

        If any write fails, no version is published and readers keep seeing
        the previous one.
        """
        replaced = self.stage(dict(replace or {}), schemas)
        appended = self.stage(dict(append or {}), schemas)
        return self.publish(replaced, appended)


def replace_table(store: TableStore, name: str, df: DataFrame, schema: T.StructType) -> DataFrame:
    """Replace one stored table atomically under a fixed schema and read it back."""
    store.commit(replace={name: df}, schemas={name: schema})
    return store.read(name, schema)


def append_rows(store: TableStore, name: str, df: DataFrame, schema: T.StructType) -> DataFrame:
    """Append a batch of rows to a stored table atomically and read the whole table back."""
    store.commit(append={name: df}, schemas={name: schema})
    return store.read(name, schema)


def compact_tables(store: TableStore, file_bytes: int = 256 << 20) -> int:
    """Rewrite every table into files of about ``file_bytes``; return the version published.

    All tables change over together and no row changes, repeated rows included.
    Rows are not shuffled: each task joins neighbouring files.
    """
    replaced = {}
    for name in store.tables():
        files = max(1, ceil(store.stored_bytes(name) / file_bytes))
        replaced.update(store.stage({name: store.read(name).coalesce(files)}))
    return store.publish(replaced=replaced, removed={name: [] for name in replaced})
