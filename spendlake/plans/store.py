"""A folder of versioned Parquet tables that change together in one commit.

Plain Parquet has no MERGE and a path cannot be overwritten while it is read,
so every change writes new files under fresh folders and then publishes one
small commit record naming the files of every table. Readers take the newest
record, so the tables of one commit (for example the ledger and the sync
cursors) become visible together or not at all. Nothing is ever overwritten
or deleted: a job that stops before its record is written leaves only
unreferenced folders, and running it again writes new ones and commits. One
writer at a time is assumed.

A table may be split into parts (the ledger is split by month). A commit then
rewrites only the parts it names and keeps the files of the other parts, so a
sync that touches a few months does not rewrite the whole ledger. Added rows get
files of their own beside those of their part, until the part is next rewritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from spendlake.sources.schemas import TABLES

WHOLE = ""
#: Additions that a table collects before the next one writes it anew, so that its files stay few.
MOST_ADDITIONS = 100
_RECORD = StructType(
    [
        StructField("version", LongType()),
        StructField("table", StringType()),
        StructField("part", StringType()),
        StructField("path", StringType()),
        StructField("meta", StringType()),
    ]
)


def _folders(paths: Iterable[str]) -> set[str]:
    """The folder written for each path: a part's path is one level below it."""
    return {p.rsplit("/", 1)[0] if "=" in p.rsplit("/", 1)[1] else p for p in paths}


def _part(key: str) -> str:
    """The part that recorded files belong to: additions are recorded as ``part/attempt``."""
    return key.split("/", 1)[0]


class Staged:
    """Files written for the next version, not yet published.

    Every attempt writes below its own folder names, so a retry after a stop never
    touches the files of an earlier attempt; those stay unreferenced. Tables may be
    written at the same time, so whoever goes through the records takes a copy.
    """

    def __init__(self, version: int, records: dict, metas: dict):
        self.version = version
        self.attempt = f"v{version}-{uuid.uuid4().hex[:12]}"
        self.records = records
        self.metas = metas


class TableStore:
    """Versioned tables under ``root``; ``schemas`` names the declared schema of each table."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(TABLES)
        self.schemas.update(schemas or {})
        self._cache: tuple[int, list[dict]] | None = None
        self._written: set[str] = set()

    # ----- reading -------------------------------------------------------------------------
    def _record(self, version: int) -> list[dict] | None:
        """The commit record of a version, or None when no attempt of it completed."""
        try:
            rows = self.spark.read.schema(_RECORD).json(f"{self.root}/_commits/v{version}-*").collect()
        except AnalysisException:
            return None
        return [r.asDict() for r in rows] or None

    def _records(self) -> tuple[int, list[dict]]:
        if self._cache is None:
            # Versions are dense, so the newest one is found by doubling and then
            # bisecting: a few small reads instead of listing every commit ever made.
            if self._record(0) is None:
                self._cache = (-1, [])
                return self._cache
            low, high = 0, 1
            while self._record(high) is not None:
                low, high = high, high * 2
            while high - low > 1:
                mid = (low + high) // 2
                if self._record(mid) is not None:
                    low = mid
                else:
                    high = mid
            self._cache = (low, self._record(low))
        return self._cache

    @property
    def version(self) -> int:
        return self._records()[0]

    def tables(self) -> set[str]:
        return {r["table"] for r in self._records()[1]}

    def parts(self, name: str) -> dict[str, str]:
        return {r["part"]: r["path"] for r in self._records()[1] if r["table"] == name and r["path"]}

    def part_names(self, name: str) -> set[str]:
        return {_part(key) for key in self.parts(name)}

    def is_parted(self, name: str) -> bool:
        return bool(self.parts(name)) and WHOLE not in self.part_names(name)

    def meta(self, name: str) -> dict:
        for r in self._records()[1]:
            if r["table"] == name and r["meta"]:
                return json.loads(r["meta"])
        return {}

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """The committed rows of a table, optionally only some of its parts."""
        schema = self.schemas[name]
        chosen = self.parts(name)
        if parts is not None:
            wanted = set(parts)
            chosen = {p: path for p, path in chosen.items() if _part(p) in wanted}
        paths = sorted(set(chosen.values()))
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # ----- writing -------------------------------------------------------------------------
    def begin(self) -> "Staged":
        """Start a change: new files go under the next version; nothing is visible until publish."""
        version, old = self._records()
        records = {(r["table"], r["part"]): r["path"] for r in old if r["path"]}
        metas = {r["table"]: r["meta"] for r in old if r["meta"]}
        return Staged(version + 1, records, metas)

    def stage_table(self, staged: "Staged", name: str, df: DataFrame) -> None:
        """Write a whole table into the pending version."""
        path = f"{self.root}/{name}/{staged.attempt}"
        self._written.add(path)
        df.select(*self.schemas[name].fieldNames()).write.parquet(path)
        self._drop(staged.records, name)
        staged.records[(name, WHOLE)] = path

    def stage_parts(
        self, staged: "Staged", name: str, df: DataFrame, column: str, replaced: Iterable[str] | None
    ) -> None:
        """Write new contents of some parts (``None``: every row of the table) into the pending version."""
        path = f"{self.root}/{name}/{staged.attempt}"
        cols = self.schemas[name].fieldNames()
        self._written.add(path)
        df.select(*cols, column).write.partitionBy(column).parquet(path)
        if replaced is None:
            self._drop(staged.records, name)
        elif (name, WHOLE) in staged.records:
            raise ValueError(f"{name} is stored whole: pass every row with replaced=None")
        else:
            gone = set(replaced)
            for key in [k for k in staged.records.copy() if k[0] == name and _part(k[1]) in gone]:
                staged.records.pop(key)
        for part in self._written_parts(path, column):
            staged.records[(name, part)] = f"{path}/{column}={part}"

    def stage_added(self, staged: "Staged", name: str, df: DataFrame, column: str | None = None) -> None:
        """Write further rows of a table into the pending version, beside the files it has.

        ``column`` holds each row's part where the table is split. Nothing is recorded when there are no rows.
        """
        additions = {key.split("/", 1)[1] for table, key in staged.records.copy() if table == name and "/" in key}
        if len(additions) >= MOST_ADDITIONS:
            rows = df.select(*self.schemas[name].fieldNames(), *([column] if column else []))
            if column is None:
                self.stage_table(staged, name, self.read_staged(staged, name).unionByName(rows))
                return
            self.stage_kept(staged, name, lambda old: old.unionByName(rows))
            return
        path = f"{self.root}/{name}/{staged.attempt}"
        self._written.add(path)
        writer = df.select(*self.schemas[name].fieldNames(), *([column] if column else [])).write
        if column is None:
            writer.parquet(path)
            added = {} if self.spark.read.schema(self.schemas[name]).parquet(path).isEmpty() else {WHOLE: path}
        else:
            writer.partitionBy(column).parquet(path)
            added = {part: f"{path}/{column}={part}" for part in self._written_parts(path, column)}
        for part, folder in added.items():
            staged.records[(name, f"{part}/{staged.attempt}" if (name, part) in staged.records else part)] = folder

    def stage_kept(self, staged: "Staged", name: str, keep: Callable[[DataFrame], DataFrame]) -> None:
        """Write the rows of a table that ``keep`` leaves into the pending version, in the parts they have now."""
        rows = self.read(name)
        if not self.is_parted(name):
            self.stage_table(staged, name, keep(rows))
            return
        column = next(iter(self.parts(name).values())).rsplit("/", 1)[1].split("=", 1)[0]
        part = F.regexp_extract(F.col("_metadata.file_path"), f"/{column}=([^/]*)/", 1)
        self.stage_parts(staged, name, keep(rows.select("*", part.alias(column))), column, None)

    def retired_folders(self, staged: "Staged") -> DataFrame:
        """Folders of earlier versions that the pending one doesn't use and that this object did not write."""
        folder = F.regexp_replace("path", "/[^/=]+=[^/]*$", "")
        ever = self.spark.read.schema(_RECORD).json(f"{self.root}/_commits/*").where("path != ''")
        known = [(p,) for p in sorted(self._written | _folders(staged.records.values()))]
        kept = self.spark.createDataFrame(known, "folder string")
        return ever.select(folder.alias("folder")).distinct().join(kept, "folder", "left_anti")

    def empty_retired(self) -> None:
        """Empty the folders that this object wrote and that the newest version no longer uses."""
        used = _folders(r["path"] for r in self._records()[1] if r["path"])
        for folder in sorted(self._written - used):
            self.spark.range(0).write.mode("overwrite").parquet(folder)
        self._written &= used

    def adopt(self, staged: "Staged", name: str, path: str) -> None:
        """Use an existing folder as the whole table, without copying."""
        self._drop(staged.records, name)
        staged.records[(name, WHOLE)] = path

    def alias(self, staged: "Staged", source: str, name: str) -> None:
        """Make ``name`` another table over the current files of ``source`` (no copy)."""
        self._drop(staged.records, name)
        for (table, part), path in list(staged.records.items()):
            if table == source:
                staged.records[(name, part)] = path

    def set_meta(self, staged: "Staged", name: str, facts: dict) -> None:
        staged.metas[name] = json.dumps(facts, sort_keys=True)

    def read_staged(self, staged: "Staged", name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """A table as the pending version will publish it, optionally only some parts."""
        wanted = None if parts is None else set(parts)
        paths = sorted(
            {p for (t, part), p in staged.records.copy().items() if t == name and (wanted is None or _part(part) in wanted)}
        )
        if not paths:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def publish(self, staged: "Staged") -> int:
        """Write the commit record: every staged table becomes visible at once."""
        rows = [(staged.version, t, part, path, staged.metas.get(t)) for (t, part), path in sorted(staged.records.items())]
        for name, facts in staged.metas.items():
            if not any(r[1] == name for r in rows):
                rows.append((staged.version, name, "_meta", "", facts))
        record = self.spark.createDataFrame(rows, _RECORD).coalesce(1)
        # One small file, committed by Spark's job commit: the record is there whole or not at all.
        record.write.json(f"{self.root}/_commits/{staged.attempt}")
        self._cache = None
        return staged.version

    def commit(
        self,
        tables: dict[str, DataFrame] | None = None,
        parted: dict[str, tuple[DataFrame, str, Iterable[str] | None]] | None = None,
        links: dict[str, str] | None = None,
        meta: dict[str, dict] | None = None,
    ) -> int:
        """Write and publish in one call: whole tables, replaced parts, adopted folders and facts."""
        staged = self.begin()
        for name, path in (links or {}).items():
            self.adopt(staged, name, path)
        for name, df in (tables or {}).items():
            self.stage_table(staged, name, df)
        for name, (df, column, replaced) in (parted or {}).items():
            self.stage_parts(staged, name, df, column, replaced)
        for name, facts in (meta or {}).items():
            self.set_meta(staged, name, facts)
        return self.publish(staged)

    def _written_parts(self, path: str, column: str) -> list[str]:
        """Part values of a freshly written folder, from its file listing."""
        try:
            files = self.spark.read.parquet(path).inputFiles()
        except AnalysisException:
            return []
        marker = f"/{column}="
        return sorted({f.split(marker, 1)[1].split("/", 1)[0] for f in files if marker in f})

    @staticmethod
    def _drop(records: dict, name: str) -> None:
        for key in [k for k in records.copy() if k[0] == name]:
            records.pop(key)


def seed_store(spark: SparkSession, root: str, source_root: str, names: Iterable[str]) -> TableStore:
    """A store whose first version adopts ``<source_root>/<name>.parquet`` for each name, without copying."""
    store = TableStore(spark, root)
    store.commit(links={name: f"{source_root.rstrip('/')}/{name}.parquet" for name in names})
    return store
