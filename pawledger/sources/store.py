"""Versioned Parquet tables with a manifest written last.

Parquet files cannot be updated in place, so every change writes new data
folders, and a new manifest version then names the folders of every table. A
table is the union of its folders: an append writes only the new rows to one
more folder, while a rewrite (an update or a cascade) replaces the list.
Readers follow the highest manifest version, so a change to several tables
becomes visible at once, and a job that fails before its manifest leaves the
previous version in force.

All writes go through Spark, so the store works on any file system the
cluster can reach. Only the manifest, a handful of rows, is read on the
driver. A single writer per store is assumed.

The store also keeps the definitions of views over its tables, and every commit
registers them anew in its session, so a view always shows the current version.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from string import Formatter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_IN_PATH = re.compile(r"/version=(\d+)/")

# Tables of one commit written at the same time.
WRITE_THREADS = 8

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("high_water", T.LongType(), True),
    T.StructField("rows", T.LongType(), True),
])


VIEW_SCHEMA = "view_name string, query string, number int"


def names_in(query: str) -> set[str]:
    """The tables and views that stand in braces in a view's query."""
    return {name for _, name, _, _ in Formatter().parse(query) if name}


@dataclass(frozen=True)
class TableEntry:
    paths: tuple[str, ...]
    high_water: int | None
    rows: int | None


class TableStore:
    """A set of tables under ``root`` whose versions move together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_root(self) -> str:
        return f"{self.root}/_manifest"

    def _manifest_rows(self, version: int | None = None):
        """A manifest version, the latest by default, and its rows.

        The latest version is taken from the listing of manifest files (no data
        is read), and only that version's rows are read.
        """
        try:
            files = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_root).inputFiles()
        except AnalysisException:
            return 0, []
        versions = [int(m.group(1)) for m in (VERSION_IN_PATH.search(f) for f in files) if m]
        if not versions:
            return 0, []
        version = version or max(versions)
        rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.manifest_root}/version={version}").collect()
        return version, rows

    def current_version(self) -> int:
        return self._manifest_rows()[0]

    def entries(self, version: int | None = None) -> dict[str, TableEntry]:
        _, rows = self._manifest_rows(version)
        grouped: dict[str, list] = {}
        for r in rows:
            grouped.setdefault(r["table_name"], []).append(r)
        out = {}
        for name, rs in grouped.items():
            counts = [r["rows"] for r in rs]
            out[name] = TableEntry(tuple(sorted(r["path"] for r in rs)), rs[0]["high_water"],
                                   None if None in counts else sum(counts))
        return out

    def tables(self) -> list[str]:
        return sorted(self.entries())

    def read(self, table: str) -> DataFrame:
        entry = self.entries().get(table)
        if entry is None:
            raise KeyError(f"table {table!r} is not in the store at {self.root}")
        return self.spark.read.parquet(*entry.paths)

    def read_all(self, version: int | None = None) -> dict[str, DataFrame]:
        """Every table of a version, the current one by default, reading the manifest once."""
        return {name: self.spark.read.parquet(*entry.paths) for name, entry in self.entries(version).items()}

    def views(self) -> dict[str, str]:
        """The queries of the store's views by name, in the order of their creation."""
        try:
            rows = self.spark.read.schema(VIEW_SCHEMA).parquet(f"{self.root}/_views").collect()
        except AnalysisException:
            return {}
        return {r["view_name"]: r["query"] for r in sorted(rows, key=lambda r: r["number"])}

    def create_view(self, name: str, query: str) -> DataFrame:
        """Define a view and return it; ``query`` names stored tables and earlier views in braces.

        The view is a temporary view of the session. Defining it again with the
        same query changes nothing; with another query it is refused.
        """
        views = self.views()
        if views.get(name, query) != query:
            raise ValueError(f"the view {name!r} exists with another query")
        known = {*self.tables(), *views}
        if name not in views:
            if name in known or not names_in(query) <= known:
                raise ValueError(f"the view {name!r} has the name of a table or uses unknown ones: {sorted(names_in(query) - known)}")
            self.spark.sql(query, **self._with_views(views, names_in(query)))  # a faulty query is not kept
            (self.spark.createDataFrame([(name, query, len(views))], VIEW_SCHEMA).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/_views"))
        self.open_views()
        return self.spark.table(name)

    def _with_views(self, views: dict[str, str], wanted: set[str]) -> dict[str, DataFrame]:
        """The wanted tables and views of the current version."""
        frames = self.read_all()
        for name, query in views.items():
            frames[name] = self.spark.sql(query, **{n: frames[n] for n in names_in(query)})
        return {name: frames[name] for name in wanted}

    def open_views(self) -> None:
        """Register the store's views over the current version; a new session calls this once."""
        views = self.views()
        if views:
            for name, frame in self._with_views(views, set(views)).items():
                frame.createOrReplaceTempView(name)

    def high_water(self, table: str) -> int | None:
        entry = self.entries().get(table)
        return None if entry is None else entry.high_water

    def reserve_keys(self, table: str, n: int, above: int = 0) -> int:
        """Set ``n`` keys of a stored table aside and return the last key before them.

        The keys lie above ``above`` and above all reserved before. They are
        recorded as given out before any row uses them, so a load that fails
        afterwards leaves a gap and no later load repeats its keys.
        """
        start = max(above, self.high_water(table) or 0)
        self.commit(high_water={table: start + n})
        return start

    def commit(self, tables: dict[str, DataFrame] | None = None, high_water: dict[str, int | None] | None = None,
               drop: tuple[str, ...] = (), count_rows: bool = False,
               appends: dict[str, DataFrame] | None = None) -> int:
        """Write new data and then a manifest naming the folders of every table.

        ``tables`` replace a table's contents; ``appends`` add rows to a table
        (creating it if absent) by writing only those rows. Tables not named
        keep their folders; names in ``drop`` leave the set. With
        ``count_rows`` the manifest records each written folder's row count
        (one more pass over the written files). A table that a view uses cannot
        be dropped. Returns the new version number.
        """
        tables, appends = tables or {}, appends or {}
        used = {name for query in self.views().values() for name in names_in(query)} if drop else set()
        if used.intersection(drop):
            raise ValueError(f"views use the tables {sorted(used.intersection(drop))}")
        version, rows = self._manifest_rows()
        new_version = version + 1
        current: dict[str, list] = {}
        for r in rows:
            current.setdefault(r["table_name"], []).append(r)
        high_water = high_water or {}

        def mark(name):
            previous = current.get(name)
            return high_water.get(name, previous[0]["high_water"] if previous else None)

        entries = []
        for name, rs in current.items():
            if name in tables or name in drop:
                continue
            entries += [(name, r["path"], mark(name), r["rows"]) for r in rs]

        attempt = uuid.uuid4().hex[:12]

        def write(item):
            name, df, suffix = item
            # A unique folder per attempt: a commit retried after a failed job
            # never meets the leftovers of the failed one.
            path = f"{self.root}/tables/{name}/v{new_version:06d}-{attempt}{suffix}"
            df.write.mode("errorifexists").parquet(path)
            return name, path, self.spark.read.parquet(path).count() if count_rows else None

        work = [(n, df, "") for n, df in tables.items()] + [(n, df, "-append") for n, df in appends.items()]
        # Tables are written as concurrent Spark jobs, so small tables do not
        # leave the cluster idle; the manifest is written only after all succeed.
        with ThreadPoolExecutor(max_workers=max(1, min(len(work), WRITE_THREADS))) as pool:
            written = list(pool.map(write, work))
        for name, path, count in written:
            entries.append((name, path, mark(name), count))
        manifest = self.spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1)
        # The newest committed version is the highest one listed, so a folder for
        # ``new_version`` can only be the remains of a failed attempt: replace it.
        manifest.write.mode("overwrite").parquet(f"{self.manifest_root}/version={new_version}")
        if tables or appends:
            self.open_views()
        return new_version
