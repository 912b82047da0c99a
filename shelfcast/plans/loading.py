"""Loading invoice exports: validation, staging, first-wins line items, audit.

One Spark job replaces the per-file loop: all exports are parsed in one scan,
and "first file by name, then line" becomes the ordering of a first-wins
aggregate, so the result equals loading the files one by one in name order.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.cleaning import DATE_FORMATS
from shelfcast.functions.pricing import PROMO_THRESHOLD
from shelfcast.operators import ingest
from shelfcast.operators.weekly import weekly_demand
from shelfcast.sources import exports
from shelfcast.sources.tables import Warehouse


BATCH_PREFIX = "load-"


@dataclass
class ExportSet:
    """Parsed exports of one folder, ready for validation and loading."""

    listing: DataFrame   # (source_file, arrived_at, size_bytes) of '.csv' files
    cells: DataFrame     # (source_file, line_no, cells)
    layouts: DataFrame   # one row per file with a header record
    bound: int           # proven upper bound on the number of layouts
    formats: Sequence[str] = DATE_FORMATS
    threshold: int = PROMO_THRESHOLD
    _details: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def read(cls, records: DataFrame, listing: DataFrame, formats: Sequence[str] = DATE_FORMATS,
             threshold: int = PROMO_THRESHOLD) -> "ExportSet":
        files = exports.csv_listing(listing)
        cells = exports.parse_records(exports.csv_records(records))
        layouts = exports.file_layouts(cells).join(files.select("source_file"), "source_file", "left_semi")
        bound = files.count()
        return cls(files, cells, layouts, bound, formats, threshold)

    @classmethod
    def read_folder(cls, spark: SparkSession, path: str, formats: Sequence[str] = DATE_FORMATS,
                    threshold: int = PROMO_THRESHOLD) -> "ExportSet":
        """Exports straight from a folder of CSV files (see ``sources.export_folder``)."""
        from shelfcast.sources import export_folder

        files = exports.csv_listing(export_folder.list_folder(spark, path))
        bound = files.count()
        cells = export_folder.read_folder_cells(spark, path, bound)
        layouts = exports.file_layouts(cells).join(files.select("source_file"), "source_file", "left_semi")
        return cls(files, cells, layouts, bound, formats, threshold)

    def details(self) -> DataFrame:
        """Detail fields of every listed file with a header, with ``header_ok``.

        This is the one full parse of the records; validation and staging
        both read it, so a job that needs both persists it once.
        """
        if self._details is not None:
            return self._details
        return exports.detail_fields(self.cells, self.layouts, self.bound, extra=("header_ok",))

    def persist(self) -> "ExportSet":
        """The same exports with the parsed detail rows kept for reuse.

        ``MEMORY_AND_DISK`` spills rather than fails, and lost blocks are
        recomputed from lineage if an executor goes away.
        """
        if self._details is None:
            # layouts (one row per file) feed both the details and the checks.
            self.layouts = self.layouts.persist(StorageLevel.MEMORY_AND_DISK)
            self._details = self.details().persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        if self._details is not None:
            self._details.unpersist()
            self.layouts.unpersist()
            self._details = None

    def validation(self) -> DataFrame:
        return exports.validate_files(self.listing, self.layouts, self.details())

    def accepted_fields(self, files: DataFrame | None = None) -> DataFrame:
        """Detail fields of loadable files, optionally only those in ``files``.

        Header checks decide here; an empty file or one without detail rows
        yields no fields anyway.
        """
        rows = self.details().filter(F.col("header_ok"))
        if files is not None:
            rows = rows.join(files.select("source_file"), "source_file", "left_semi")
        return rows.drop("header_ok")

    def staging(self, files: DataFrame | None = None) -> DataFrame:
        return ingest.staging_rows(self.accepted_fields(files), self.formats)

    def lines(self, files: DataFrame | None = None) -> DataFrame:
        return ingest.line_items(self.staging(files), self.formats, self.threshold)


def reload_all(spark: SparkSession, exp: ExportSet, wh: Warehouse, load_id: str = "reload") -> dict:
    """Empty the three tables, load every accepted export, rebuild weekly.

    With no '.csv' export at all nothing is changed. Loads that stopped half-way are closed, as
    their staged files go too; their exports are among those loaded here. Returns the load id
    under which the rejected files and the audit are reported.
    """
    if exp.bound == 0:
        return {"load_id": None}
    exp.persist()
    try:
        checks = exp.validation()
        wh.write_report("rejected_files", checks.filter(F.col("status") == "rejected"), load_id)
        rejected = wh.report("rejected_files", load_id).select("source_file")
        ok_files = exp.listing.select("source_file").join(rejected, "source_file", "left_anti")
        wh.close_loads()
        wh.replace_staging(exp.staging(ok_files), ok_files, load_id, full=True)
    finally:
        exp.unpersist()
    staged = wh.staging()
    lines = ingest.line_items(staged, exp.formats, exp.threshold)
    winners = ingest.first_wins(lines)
    wh.write_line_items(winners, load_id, full=True)
    stored = wh.own_line_items().filter(F.col("load_id") == load_id)
    audit = ingest.load_audit(staged, stored, ok_files)
    wh.write_report("load_audit", audit, load_id)
    wh.write_weekly(weekly_demand(wh.line_items()))
    return {"load_id": load_id}


def _stage_new(exp: ExportSet, wh: Warehouse, stored: DataFrame, load_id: str) -> None:
    """Stage the accepted exports whose names have no stored line, and list the rejected ones."""
    exp.persist()
    try:
        checks = exp.validation()
        wh.write_report("rejected_files", checks.filter(F.col("status") == "rejected"), load_id)
        rejected = wh.report("rejected_files", load_id).select("source_file")
        candidates = exp.listing.join(rejected, "source_file", "left_anti")
        loaded_names = ingest.within_range(stored.select("source_file"), candidates, "source_file").distinct()
        todo = candidates.join(loaded_names, "source_file", "left_anti")
        wh.replace_staging(exp.staging(todo), todo, load_id)
    finally:
        exp.unpersist()


def load_new(spark: SparkSession, exp: ExportSet, wh: Warehouse, order: str = "name",
             load_id: str | None = None) -> str:
    """Add new exports on top of the stored line items; resumable.

    Files whose name already has a stored line are skipped. A line is
    inserted only if its (invoice_num, sku_id) is neither stored nor on an
    earlier line of the same run (earlier file by ``order`` -- 'name' or
    'arrival' -- then lower line_no). If a previous run stopped before its
    commit, it is taken up again under its own id: files that it has staged are
    not parsed again, and its partial lines are ignored when reading the stored
    state and overwritten, so the final tables equal one uninterrupted run.
    """
    # Only a load of this kind is taken up again; a stream replays its own.
    pending = wh.pending_load(BATCH_PREFIX)
    if load_id is None:
        load_id = pending or f"{BATCH_PREFIX}{uuid.uuid4().hex}"
    if load_id != pending:
        wh.log_load(load_id, "started")
    stored = wh.line_items(exclude_load=load_id)
    if not wh.reached(load_id, "staged"):
        _stage_new(exp, wh, stored, load_id)
        wh.log_load(load_id, "staged")
    todo, staged = wh.staged_files(load_id), wh.staging(load_id)
    lines = ingest.line_items(staged, exp.formats, exp.threshold)
    if order == "arrival":
        lines = lines.join(exp.listing.select("source_file", "arrived_at"), "source_file")
        winners = ingest.first_wins(lines, order=("arrived_at", "source_file", "line_no")).drop("arrived_at")
    else:
        winners = ingest.first_wins(lines)
    winners.persist()
    try:
        # Staged rows are already written, so their count is a cheap, proven bound.
        inserted = ingest.not_stored(winners, stored, incoming_rows=staged.count())
        wh.write_line_items(inserted, load_id)
    finally:
        winners.unpersist()
    mine = wh.own_line_items().filter(F.col("load_id") == load_id)
    audit = ingest.load_audit(staged, mine, todo)
    wh.write_report("load_audit", audit, load_id)
    wh.log_load(load_id, "committed")
    return load_id


def load_one_file(spark: SparkSession, exp: ExportSet, wh: Warehouse, file_name: str) -> str | None:
    """Load one named export onto the stored line items, weekly untouched.

    An unknown or rejected name raises before anything is written. A name
    that already has stored lines loads nothing and returns None.
    """
    target = exp.listing.filter(F.col("source_file") == file_name)
    checks = exports.validate_files(target, exp.layouts, exp.details()).collect()
    if not checks:
        raise FileNotFoundError(f"no export named {file_name!r}")
    if checks[0]["status"] != "accepted":
        raise ValueError(f"export {file_name!r} rejected: {checks[0]['reason']}")
    stored = wh.line_items()
    if stored.filter(F.col("source_file") == file_name).limit(1).count() > 0:
        return None
    load_id = f"file-{uuid.uuid4().hex}"
    wh.log_load(load_id, "started")
    wh.replace_staging(exp.staging(target), target, load_id)
    staged = wh.staging().filter(F.col("source_file") == file_name)
    winners = ingest.first_wins(ingest.line_items(staged, exp.formats, exp.threshold))
    wh.write_line_items(ingest.not_stored(winners, wh.line_items(exclude_load=load_id),
                                          incoming_rows=staged.count()), load_id)
    mine = wh.own_line_items().filter(F.col("load_id") == load_id)
    wh.write_report("load_audit", ingest.load_audit(staged, mine, target), load_id)
    wh.log_load(load_id, "committed")
    return load_id
