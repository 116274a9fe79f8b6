"""Stored tables as a read-only base snapshot plus committed run folders.

Layout under ``root``::

    <table>/run_id=<id>/attempt=<a>/part-*.parquet   rows one attempt of a run appended
    _commits/run_id=<id>/attempt=<a>/...             the commit row, written last

Tables with a PO number have one more level, ``po_bucket=<n>``: a hash of the PO
number. A run that concerns few POs reads their buckets only. Two things that would
otherwise need old rows are kept as rows of runs, too: ``invoiced_totals`` holds what
each run's invoice lines add to the totals per PO and item, and ``deleted_pos``,
``deleted_links`` and ``changed_lines`` hold what maintenance runs took out or changed;
``table`` applies them on reading.

Every attempt of a run writes new folders of its own (never overwriting), then
its commit row names that attempt. Readers see the base plus the committed
attempt of each committed run only, so a run that stops part-way is invisible,
and restarting it writes a fresh attempt: nothing is doubled, lost or deleted,
and an executor lost mid-write simply has its tasks retried. Parquet has no
multi-table transaction; the commit row plays that part, and one writer at a
time is assumed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermatch import schemas as S
from ledgermatch.operators.matching import totals_to_store
from ledgermatch.session import plan_unions_safely
from ledgermatch.sources.tables import table_path

COMMITS = "_commits"
PO_BUCKETS = 64
BUCKETED = {
    "purchase_orders", "po_line_items", "invoices", "invoice_line_items", "reports",
    "invoiced_totals", "deleted_pos", "changed_lines",
}


def po_bucket(po_number: Column) -> Column:
    """The part of the store that holds a PO's rows. Stored folders rely on it: it must never change."""
    return F.pmod(F.xxhash64(po_number), F.lit(PO_BUCKETS)).cast("int")


def buckets_of(pos: DataFrame) -> list[int] | None:
    """Buckets that the given POs lie in, at most ``PO_BUCKETS`` numbers; none if they are all."""
    found = sorted(r[0] for r in pos.select(po_bucket(F.col("po_number"))).distinct().collect())
    return found if len(found) < PO_BUCKETS else None


def _in_buckets(rows: DataFrame, buckets: list[int] | None) -> DataFrame:
    """Rows of the given buckets, if the table is laid out by them."""
    if "po_bucket" not in rows.columns:
        return rows
    return (rows if buckets is None else rows.where(F.col("po_bucket").isin(buckets))).drop("po_bucket")


def run_concurrently(tasks) -> list:
    """Run independent Spark actions from driver threads so their jobs share the cluster.

    Each task is a no-argument callable; results come back in order and the
    first failure is raised after all tasks have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
    return [f.result() for f in futures]


def _fs(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


COMPLETE = "_SUCCESS"
WITH_ROWS = "{po_bucket=*,part-*}"


def attempt_folders(spark: SparkSession, folder: str, holding: str) -> set[tuple[str, str]]:
    """(run id, attempt) pairs under ``folder`` that hold some file or folder, from one listing call.

    ``COMPLETE`` finds writes that have finished: Spark makes a folder before it writes rows and
    adds the success file last. ``WITH_ROWS`` finds those with data; a table without rows has no bucket.
    """
    fs, _ = _fs(spark, folder)
    out = set()
    for status in fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/run_id=*/attempt=*/{holding}")) or []:
        attempt_path = status.getPath().getParent()
        run = attempt_path.getParent().getName()[len("run_id="):]
        out.add((run, attempt_path.getName()[len("attempt="):]))
    return out


def write_by_po(df: DataFrame, path: str, sort_by: list[str]) -> None:
    """Write rows with a PO number into one folder per bucket.

    Rebalancing gathers a bucket's rows in few files, and splits a bucket that one large PO fills.
    """
    laid_out = df.withColumn("po_bucket", po_bucket(F.col("po_number"))).hint("rebalance", "po_bucket")
    laid_out.sortWithinPartitions("po_bucket", *sort_by).write.mode("errorifexists").partitionBy("po_bucket").parquet(path)


class RunStore:
    """Read the current state of the stored tables and append runs to it."""

    def __init__(self, spark: SparkSession, base_dir: str, root: str):
        self.spark = spark
        self.base_dir = base_dir
        self.root = root.rstrip("/")
        self._attempts: dict[str, str] = {}
        plan_unions_safely(spark)

    def begin(self, run_id: str) -> str:
        """Start a fresh attempt of ``run_id``; its writes go to new folders."""
        attempt = "a" + uuid.uuid4().hex[:12]
        self._attempts[run_id] = attempt
        return attempt

    def _attempt_of(self, run_id: str, committed: dict[str, str]) -> str | None:
        return committed.get(run_id) or self._attempts.get(run_id)

    # -- reading ----------------------------------------------------------------------

    def committed(self) -> dict[str, str]:
        """Committed runs and their committed attempt, in order of run id, from one folder listing."""
        out: dict[str, str] = {}
        for run, attempt in sorted(attempt_folders(self.spark, f"{self.root}/{COMMITS}", COMPLETE)):
            out.setdefault(run, attempt)
        return out

    def committed_runs(self) -> list[str]:
        return list(self.committed())

    def is_committed(self, run_id: str) -> bool:
        return run_id in self.committed()

    def base(self, name: str, schema: T.StructType | None = None, buckets: list[int] | None = None) -> DataFrame:
        path = table_path(self.base_dir, name)
        schema = schema or S.TABLE_SCHEMAS.get(name)
        if path_exists(self.spark, path):
            return _in_buckets(self.spark.read.parquet(path), buckets)
        if schema is None:
            raise FileNotFoundError(path)
        return self.spark.createDataFrame([], schema)

    def appended(self, name: str, runs: list[str], buckets: list[int] | None = None) -> DataFrame | None:
        """Rows the given runs wrote to ``name`` (committed attempt, or this process's attempt)."""
        folder = f"{self.root}/{name}"
        present = attempt_folders(self.spark, folder, WITH_ROWS)
        committed = self.committed()
        paths = []
        for r in runs:
            attempt = self._attempt_of(r, committed)
            if attempt is not None and (r, attempt) in present:
                paths.append(f"{folder}/run_id={r}/attempt={attempt}")
        if not paths:
            return None
        return _in_buckets(self.spark.read.option("basePath", folder).parquet(*paths).drop("attempt"), buckets)

    def snapshot(self, include: list[str] | tuple[str, ...] = ()) -> list[str]:
        """The committed runs now, plus ``include`` (e.g. the run being written)."""
        committed = self.committed_runs()
        return committed + [r for r in include if r not in committed]

    def table(
        self,
        name: str,
        include: list[str] | tuple[str, ...] = (),
        runs: list[str] | None = None,
        with_run: bool = False,
        buckets: list[int] | None = None,
    ) -> DataFrame:
        """The base table plus the rows of ``runs`` (default: committed runs and ``include``), after maintenance.

        ``with_run`` adds ``run_id``, empty for rows of the base table. ``buckets`` limits
        the read to some of the store's parts; rows of other parts may still occur.
        """
        base = self._base_totals(buckets) if name == "invoiced_totals" else self.base(name, buckets=buckets)
        rows = base.withColumn("run_id", F.lit(""))
        runs = self.snapshot(include) if runs is None else runs
        extra = self.appended(name, runs, buckets)
        if extra is not None:
            rows = rows.unionByName(extra.select(*rows.columns))
        rows = self._changed(name, self._undeleted(name, rows, runs, buckets), runs, buckets)
        return rows if with_run else rows.drop("run_id")

    def _undeleted(self, name: str, rows: DataFrame, runs: list[str], buckets: list[int] | None) -> DataFrame:
        """Rows that no later maintenance run deleted. A document stored again after its deletion stays."""
        by_link = name == "report_invoices"
        if not by_link and name not in BUCKETED:
            return rows
        gone = self.appended("deleted_links" if by_link else "deleted_pos", runs, buckets)
        if gone is None:
            return rows
        key = "link_id" if by_link else "po_number"
        before = self.appended("runs_before", runs).groupBy("run_id").agg(F.collect_set("earlier").alias("earlier"))
        later = [
            (F.col("gone.run_id") == r.run_id) & F.col("rows.run_id").isin("", *r.earlier) for r in before.collect()
        ]
        same = (F.col(f"rows.{key}") == F.col(f"gone.{key}")) & reduce(Column.__or__, later)
        return rows.alias("rows").join(gone.select(key, "run_id").alias("gone"), same, "left_anti")

    def _changed(self, name: str, rows: DataFrame, runs: list[str], buckets: list[int] | None) -> DataFrame:
        """PO lines with the values that maintenance runs gave them last."""
        changes = self.appended("changed_lines", runs, buckets) if name == "po_line_items" else None
        if changes is None:
            return rows
        values = ["quantity", "unit_price", "total_price", "updated_at"]
        last = changes.groupBy("line_id").agg(F.max_by(F.struct(*values), F.struct("updated_at", "run_id")).alias("new"))
        new = {c: F.when(F.col("new").isNull(), F.col(c)).otherwise(F.col(f"new.{c}")) for c in values}
        return rows.join(last, "line_id", "left").withColumns(new).select(*rows.columns)

    def _base_totals(self, buckets: list[int] | None) -> DataFrame:
        """Invoiced totals of the base table, added up once and kept under ``_base_totals``."""
        folder = f"{self.root}/_base_totals"
        totals = totals_to_store(self.base("invoice_line_items"))
        if not attempt_folders(self.spark, folder, COMPLETE):
            write_by_po(totals, f"{folder}/run_id=base/attempt=a{uuid.uuid4().hex[:12]}", [])
        done = attempt_folders(self.spark, folder, COMPLETE) & attempt_folders(self.spark, folder, WITH_ROWS)
        if not done:
            return totals  # of a table without rows
        return _in_buckets(self.spark.read.parquet(f"{folder}/run_id=base/attempt={min(done)[1]}"), buckets)

    def run_rows(self, name: str, runs: list[str] | None = None) -> DataFrame | None:
        """Rows that runs appended to ``name``, with their ``run_id``."""
        return self.appended(name, self.committed_runs() if runs is None else runs)

    # -- id high-water marks -------------------------------------------------------------

    def high_water(self, name: str, col: str, runs: list[str] | None = None) -> int:
        """The largest ``col`` in use in ``name`` without scanning the table.

        The base table's maximum is computed once and kept under ``_base_marks``;
        each run records the largest ids it assigned in its ``_id_marks`` rows.
        """
        runs = self.snapshot() if runs is None else runs
        top = self._base_mark(name, col)
        marks = self.appended("_id_marks", runs)
        if marks is not None:
            run_top = marks.where(F.col("table_name") == name).agg(F.max("max_id")).first()[0]
            top = max(top, int(run_top or 0))
        return top

    def _base_mark(self, name: str, col: str) -> int:
        path = f"{self.root}/_base_marks/{name}"
        if path_exists(self.spark, path):
            marks = self.spark.read.option("recursiveFileLookup", "true").parquet(path)
            return int(marks.agg(F.max("max_id")).first()[0])
        value = self.base(name).agg(F.max(col)).first()[0]
        value = int(value or 0)
        mark = self.spark.range(1).select(F.lit(value).cast("bigint").alias("max_id"))
        mark.coalesce(1).write.mode("errorifexists").parquet(f"{path}/m{uuid.uuid4().hex[:12]}")
        return value

    def record_marks(self, run_id: str, marks: dict[str, int]) -> None:
        rows = [(name, int(v)) for name, v in marks.items()]
        df = self.spark.createDataFrame(rows, "table_name string, max_id bigint")
        self.write(run_id, "_id_marks", df.coalesce(1))

    # -- writing ----------------------------------------------------------------------

    def write(self, run_id: str, name: str, df: DataFrame, sort_by: list[str] | None = None) -> None:
        """Write this attempt's rows of ``name`` to a new folder; ``sort_by`` clusters files for min/max skipping."""
        attempt = self._attempts.get(run_id) or self.begin(run_id)
        path = f"{self.root}/{name}/run_id={run_id}/attempt={attempt}"
        if name in BUCKETED:
            write_by_po(df, path, sort_by or [])
            return
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        df.write.mode("errorifexists").parquet(path)

    def commit(self, run_id: str, run_ts) -> None:
        attempt = self._attempts.get(run_id) or self.begin(run_id)
        marker = self.spark.range(1).select(F.lit(run_ts).cast("timestamp_ntz").alias("run_ts"))
        marker.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/{COMMITS}/run_id={run_id}/attempt={attempt}"
        )
