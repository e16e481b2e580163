"""A folder of star-schema tables that jobs read and write.

Layout under ``root`` (a shared folder every executor can reach):

* ``<table>/gen=<id>/`` holds the files of one write; those of fact tables lie in
  ``month=<first day>/`` below it (NULL dates in the default partition).
* ``_catalog/`` is an append-only log. An entry holds the whole state of a
  table: which write each of its months is read from. All entries of one change
  go into one file, so readers see either none or all of it, whatever number of
  tables it touches. After every ``EPOCH`` changes a new log starts with the state
  of all tables, so opening a warehouse never reads more than one log.
* ``_staging/`` holds intermediate results.

Files are never changed or deleted: a job writes new ones and then commits them, so a
stop at any point leaves the tables as they were, and running jobs keep what they read.

Fact tables also store when and where each row's record arrived (``ARRIVAL``), which
``table(..., arrivals=True)`` returns. There is one writer per warehouse at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.dates import month_start
from ..session import run_concurrently
from .tables import read_if_exists

PARTITION = "month"
EPOCH = 100
#: Writes that a month, or a table without months, is read from before an append joins them.
MAX_WRITES = 32

#: Tables and intermediate results are mostly text and counts, which this stores in less space than Spark's default.
COMPRESSION = "zstd"

_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"

_CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("location", T.StringType(), True),
    T.StructField("dropped", T.BooleanType(), False),
    T.StructField("id_floor", T.LongType(), True),
    T.StructField("parts", T.MapType(T.StringType(), T.ArrayType(T.StringType())), False),
    T.StructField("version", T.LongType(), False),
    T.StructField("written_at", T.TimestampType(), False),
])


@dataclass(frozen=True)
class Staged:
    """Rows written for a table that are not part of it yet.

    ``how`` says what they become on commit: the whole table (``all``), the whole of
    ``months`` (``months``) or further rows (``append``).
    """

    name: str
    location: str
    how: str
    months: tuple
    found: tuple
    highest_id: int | None


def _folder(month: date | None) -> str:
    return f"{PARTITION}={_NO_MONTH if month is None else month.isoformat()}"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._state: dict[str, dict] | None = None
        self._epoch = 0
        self._specs: dict[str, schemas.TableSpec] = dict(schemas.SPECS)

    def spec(self, name: str) -> schemas.TableSpec:
        if name not in self._specs:
            # A table created from a column map in an earlier run: its schema is in its files.
            loc = self.location(name)
            self._specs[name] = schemas.TableSpec(name=name, schema=self.spark.read.parquet(loc).schema)
        return self._specs[name]

    def create_table(self, name: str, fields: dict[str, str]) -> bool:
        """Create a table from a column-name -> SQL type map if absent; returns whether it was created."""
        ddl = ", ".join(f"`{c}` {t}" for c, t in fields.items())
        schema = self.spark.createDataFrame([], ddl).schema
        self._specs.setdefault(name, schemas.TableSpec(name=name, schema=schema))
        return self.create(name)

    # -- catalog -----------------------------------------------------------
    def _log_path(self, epoch: int) -> str:
        return f"{self.root}/_catalog" + (f"-{epoch}" if epoch else "")

    def _read_log(self, epoch: int) -> DataFrame | None:
        return read_if_exists(self.spark.read.schema(_CATALOG_SCHEMA), self._log_path(epoch))

    def _last_epoch(self) -> int:
        """Logs are numbered without gaps: double the number until none is there, then halve the distance."""
        low, step = 0, 1
        while self._read_log(low + step) is not None:
            low, step = low + step, 2 * step
        while step > 1:
            step //= 2
            if self._read_log(low + step) is not None:
                low += step
        return low

    def catalog(self) -> dict[str, dict]:
        """Latest catalog entry per table (metadata: a handful of rows)."""
        if self._state is None:
            self._epoch = self._last_epoch()
            log = self._read_log(self._epoch)
            rows = log.collect() if log is not None else []
            self._state = {r["table_name"]: r.asDict() for r in sorted(rows, key=lambda r: r["version"])}
        return self._state

    def _log(self, entries: list[dict]) -> None:
        """Write the new state of some tables in one file: they take effect together."""
        state = self.catalog()
        last = max([e["version"] for e in state.values()], default=0)
        changed = {}
        for e in entries:
            old = changed.get(e["table_name"]) or state.get(e["table_name"]) or {}
            floor = max(e.get("id_floor") or 0, old.get("id_floor") or 0) or None
            changed[e["table_name"]] = {"location": old.get("location"), "dropped": False, "parts": old.get("parts") or {}, **e, "id_floor": floor}
        epoch = (last + 1) // EPOCH
        new = {**(state if epoch > self._epoch else {}), **changed}
        now = datetime.now(timezone.utc)
        new = {name: {**e, "version": last + 1, "written_at": now} for name, e in new.items()}
        rows = [tuple(e[f] for f in _CATALOG_SCHEMA.fieldNames()) for e in new.values()]
        self.spark.createDataFrame(rows, _CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path(epoch))
        # Single writer: the cached state is updated in place instead of re-read.
        self._epoch = epoch
        state.update(new)

    def exists(self, name: str) -> bool:
        e = self.catalog().get(name)
        return e is not None and not e["dropped"]

    def location(self, name: str) -> str:
        """The folder of the table's latest write."""
        if not self.exists(name):
            raise LookupError(f"table {name!r} does not exist")
        return self.catalog()[name]["location"]

    def id_floor(self, name: str) -> int:
        """Highest row id ever issued for a table (ids are never given out twice)."""
        return (self.catalog().get(name) or {}).get("id_floor") or 0

    # -- reads -------------------------------------------------------------
    def _stored_schema(self, name: str) -> T.StructType:
        spec = self.spec(name)
        if spec.partition_by_month:
            return T.StructType(spec.schema.fields + schemas.ARRIVAL.fields)
        return spec.schema

    def months(self, name: str) -> list[date | None]:
        """The months that a fact table holds rows of."""
        return [None if m == _NO_MONTH else date.fromisoformat(m) for m in self.catalog()[name]["parts"]]

    def table(self, name: str, months: list | None = None, exclude_months: bool = False, arrivals: bool = False) -> DataFrame:
        """The table's rows; for facts, optionally only (or all but) the listed months, whose files alone are read."""
        self.location(name)  # it must exist
        spec, parts = self.spec(name), self.catalog()[name]["parts"]
        schema = self._stored_schema(name) if arrivals else spec.schema
        if spec.partition_by_month:
            asked = None if months is None else {_folder(m) for m in months}
            paths = [f"gen={gen}/{PARTITION}={m}" for m, gens in parts.items() for gen in gens
                     if asked is None or (f"{PARTITION}={m}" in asked) != exclude_months]
        else:
            paths = [f"gen={gen}" for gens in parts.values() for gen in gens]
        if not paths:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{name}"
        files = self.spark.read.option("basePath", base).schema(T.StructType(schema.fields + [T.StructField("gen", T.StringType())]))
        return files.parquet(*[f"{base}/{p}" for p in paths]).select(*schema.fieldNames())

    # -- writes ------------------------------------------------------------
    def _prepare(self, name: str, df: DataFrame, keep: tuple[str, ...] = (), gather: bool = True) -> DataFrame:
        # Columns a batch leaves out are stored as NULL.
        out = df.select(
            *[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
              for f in self._stored_schema(name).fields],
            *keep,
        )
        if self.spec(name).partition_by_month:
            out = out.withColumn(PARTITION, month_start("execution_date"))
            if gather:
                # Few files per month: without this, every task would write one for each month it holds.
                out = out.hint("rebalance", F.col(PARTITION))
        return out

    def _write(self, name: str, df: DataFrame, keep: tuple[str, ...] = (), gather: bool = True) -> tuple[str, int | None]:
        """Write rows to a folder of their own; returns it and the highest row id in it."""
        spec = self.spec(name)
        location = f"{self.root}/{name}/gen=g{uuid.uuid4().hex[:12]}"
        seen = Observation()
        rows = self._prepare(name, df, keep, gather).observe(seen, F.max(spec.row_id or F.lit(None).cast("long")).alias("highest"))
        writer = rows.write.mode("overwrite").option("compression", COMPRESSION)
        (writer.partitionBy(PARTITION) if spec.partition_by_month else writer).parquet(location)
        return location, seen.get["highest"]

    def stage(self, name: str, df: DataFrame, how: str = "all", months: list | None = None, keep: tuple[str, ...] = (),
              found: list | None = None, gather: bool = True) -> Staged:
        """Write rows for a table without changing it; ``commit`` makes them part of it.

        ``months`` are replaced even where no row of them is left (``how="months"``). ``found``
        lists the months that the rows lie in, where the caller knows them. ``keep``
        names extra columns (e.g. change flags) stored alongside. ``gather=False`` saves the shuffle that
        brings each month into few files; it suits rows read from a few large files.
        """
        spec = self.spec(name)
        if how == "append" and self.exists(name) and max(map(len, self.catalog()[name]["parts"].values()), default=0) >= MAX_WRITES:
            how, df, found = "all", self.table(name, arrivals=True).unionByName(df, allowMissingColumns=True), None
        location, highest = self._write(name, df, keep, gather)
        if not spec.partition_by_month:
            found = [] if spec.row_id and highest is None else [None]
        elif found is None:
            written = self.spark.read.schema(T.StructType([T.StructField(PARTITION, T.DateType())])).parquet(location)
            found = [r[0] for r in written.distinct().collect()]
        return Staged(name, location, how, tuple(months or ()), tuple(found), highest)

    def read_staged(self, staged: Staged) -> DataFrame:
        """Rows of a write, with any extra columns, without the partition column."""
        df = self.spark.read.parquet(staged.location) if staged.found else self.spark.createDataFrame([], self._stored_schema(staged.name))
        return df.drop(PARTITION) if self.spec(staged.name).partition_by_month else df

    def after(self, staged: Staged) -> DataFrame:
        """The table as it will be once a write that appends to it or replaces it is committed."""
        rows = self.read_staged(staged).select(*self.spec(staged.name).columns)
        return rows if staged.how == "all" else self.table(staged.name).unionByName(rows)

    def commit(self, changes: list[Staged]) -> None:
        """Make staged rows part of their tables, all at once."""
        entries: dict[str, dict] = {}
        for c in changes:
            old = entries.get(c.name) or (self.catalog()[c.name] if self.exists(c.name) else {"parts": {}})
            key = lambda m: (_NO_MONTH if m is None else m.isoformat()) if self.spec(c.name).partition_by_month else "all"
            gone = {key(m) for m in (*c.months, *c.found)}
            kept = {m: gens for m, gens in old["parts"].items() if c.how == "append" or c.how == "months" and m not in gone}
            gen = c.location.rsplit("gen=", 1)[1]
            entries[c.name] = {"table_name": c.name, "location": c.location, "id_floor": max(c.highest_id or 0, old.get("id_floor") or 0),
                               "parts": {**kept, **{key(m): [*kept.get(key(m), []), gen] for m in c.found}}}
        if entries:
            self._log(list(entries.values()))

    def create(self, name: str) -> bool:
        """Create an empty table if absent; returns whether it was created."""
        return bool(self.create_missing([self.spec(name)]))

    def create_missing(self, specs) -> list[str]:
        """Create those of the tables that are absent, all at once; returns their names."""
        missing = [s.name for s in specs if not self.exists(s.name)]
        none = lambda name: Staged(name, self._write(name, self.spark.createDataFrame([], self.spec(name).schema))[0], "all", (), (), None)
        self.commit(run_concurrently([lambda n=n: none(n) for n in missing]))
        return missing

    def replace_many(self, tables: dict[str, DataFrame]) -> None:
        """Give several tables new rows, all at once."""
        self.commit(run_concurrently([lambda n=n, df=df: self.stage(n, df) for n, df in tables.items()]))

    def replace(self, name: str, df: DataFrame) -> None:
        self.replace_many({name: df})

    def drop(self, name: str) -> bool:
        """Drop a table if it exists (its files stay in place); returns whether it existed."""
        if not self.exists(name):
            return False
        self._log([{"table_name": name, "location": None, "dropped": True, "parts": {}}])
        return True

    def overwrite_months(self, name: str, rows: DataFrame, months: list | None = None) -> None:
        """Replace the months present in ``rows``, and those listed, by exactly ``rows``."""
        self.commit([self.stage(name, rows, "months", months)])

    def append(self, name: str, df: DataFrame) -> None:
        self.commit([self.stage(name, df, "append")])

    # -- setup -------------------------------------------------------------
    def load_snapshot(self, source, names=None) -> None:
        """Copy tables from a reader with ``.table(name)`` (e.g. ParquetTables) into this warehouse."""
        names = names or [s.name for s in schemas.STAR_SCHEMA]
        self.commit(run_concurrently([lambda n=n: self.stage(n, source.table(n), gather=False) for n in names]))

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once to the staging area and return it read back.

        Cuts the lineage (like a reliable checkpoint) so that a result stays
        what it was even after the tables it came from are rewritten.
        """
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
