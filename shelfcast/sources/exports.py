"""Invoice exports: records of mixed-type CSV files, read by their own headers.

An export file holds one invoice-header name row (record 0), then ``Header``,
detail-header and ``Detail`` records, and sometimes ``Trailer`` records. The
columns of a detail row are found through the names in record 0 of the *same*
file, because layouts differ between files; two unnamed positions (28 and 29)
hold the invoice date and the quantity.

Input here is a table of records ``(source_file, line_no, record)`` with the
record's CSV text, and a folder listing ``(file_name, arrived_at, size_bytes)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.cleaning import MISSING_TOKENS, null_if_missing, strip_ws
from shelfcast.session import broadcast_if_small

CSV_SUFFIX = ".csv"
# One CSV field with the comma before it: quoted (quotes doubled inside, line breaks and
# commas allowed) or plain. A quote inside a plain field is text. Possessive, so a long
# field is read once.
QUOTED = '"(?:[^"]++|"")*+"'
FIELD = f",({QUOTED}[^,]*+|[^,]*+)"

# Record-0 names of the fields a detail row is read through. The names are
# those of the invoice-header row, so they do not describe the detail values:
# "InvoiceDate" holds the product id, "Trip" the regular unit price and
# "ZipCode" the net unit price.
RECTYPE_NAME = "RecType"
FIELD_NAMES = {
    "inv_num": "InvNum",
    "sku_id_raw": "InvoiceDate",
    "brand_raw": "CustAddr1",
    "description_raw": "CustAddr2",
    "reg_unit_raw": "Trip",
    "net_unit_raw": "ZipCode",
}
# Names a file must have to be loaded; the brand (CustAddr1) is optional.
REQUIRED_NAMES = ("InvNum", "InvoiceDate", "CustAddr2", "Trip", "ZipCode")
# Zero-based positions of the two unnamed fields: invoice date and quantity.
DATE_POSITION = 28
QTY_POSITION = 29

DETAIL_FIELDS = ["inv_num", "invoice_date_raw", "sku_id_raw", "brand_raw",
                 "description_raw", "qty_raw", "reg_unit_raw", "net_unit_raw"]


def csv_records(records: DataFrame, suffix: str = CSV_SUFFIX) -> DataFrame:
    """Records of files whose name ends exactly (case-sensitive) in ``suffix``.

    Parsing is CPU-bound; when the scan yields fewer splits than the cluster
    has cores (a small table stored in few row groups), the records are spread
    round-robin first. Large tables have plenty of splits and are not moved.
    """
    out = records.filter(F.col("source_file").endswith(suffix))
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < cores:
        out = out.repartition(cores)
    return out


def csv_listing(listing: DataFrame, suffix: str = CSV_SUFFIX) -> DataFrame:
    """Listing rows of ``suffix`` files, renamed to ``source_file``."""
    return (listing.filter(F.col("file_name").endswith(suffix))
            .withColumnRenamed("file_name", "source_file"))


def _unquoted(field: Column) -> Column:
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def parse_records(records: DataFrame) -> DataFrame:
    """``(source_file, line_no, cells)``: each record split into all its CSV fields.

    Comma separated, ``"`` quoting, ``""`` is one quote inside quotes, and a
    quoted field may hold commas and line breaks. Quotes are removed, white
    space kept, empty fields are null and any other text (``NA`` too) stays.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(FIELD), F.lit(1))
    # A generator over a one-element array keeps the optimizer from inlining
    # the parse into each of its many later uses.
    return records.select("source_file", "line_no", F.explode(F.array(F.transform(fields, _unquoted))).alias("cells"))


def _position(header: Column, name: str) -> Column:
    """One-based position of ``name`` among the header cells, null if absent."""
    return F.nullif(F.array_position(header, F.lit(name)), F.lit(0)).cast("int")


def file_layouts(cells: DataFrame) -> DataFrame:
    """One row per file with record 0: positions of the fields it names.

    Columns: ``source_file``, ``header``, ``pos_rectype``, one ``pos_<field>``
    per detail field (one-based, null when the name is absent),
    ``missing_names`` (required names the header lacks), ``names_unnamed``
    (true when position 28 or 29 carries a name) and ``header_ok``.
    """
    header = F.col("header")
    missing = F.array_except(F.array(*[F.lit(n) for n in REQUIRED_NAMES]), header)
    named_fixed = (F.try_element_at(header, F.lit(DATE_POSITION + 1)).isNotNull()
                   | F.try_element_at(header, F.lit(QTY_POSITION + 1)).isNotNull())
    cols = [F.col("source_file"), header, _position(header, RECTYPE_NAME).alias("pos_rectype")]
    cols += [_position(header, name).alias(f"pos_{field}") for field, name in FIELD_NAMES.items()]
    return (cells.filter(F.col("line_no") == 0)
            .select("source_file", F.col("cells").alias("header"))
            .select(*cols, missing.alias("missing_names"), named_fixed.alias("names_unnamed"))
            .withColumn("header_ok", (F.size("missing_names") == 0) & ~F.col("names_unnamed")))


def _rec_type(cells: Column) -> Column:
    return F.try_element_at(cells, F.col("pos_rectype"))


def is_detail(rec_type: Column) -> Column:
    """Record type with outer white space removed is exactly ``Detail``."""
    return F.coalesce(strip_ws(rec_type) == F.lit("Detail"), F.lit(False))


LAYOUT_JOIN_COLUMNS = ["source_file", "pos_rectype", *[f"pos_{f}" for f in FIELD_NAMES], "header_ok"]


def with_layout(cells: DataFrame, layouts: DataFrame, bound_rows: int) -> DataFrame:
    """Attach each record's file layout; broadcast only under a proven bound.

    Only the file name, the integer positions and the header flag travel
    (tens of bytes per file), never the header text itself.
    """
    small = layouts.select(*[c for c in LAYOUT_JOIN_COLUMNS if c in layouts.columns])
    return cells.join(broadcast_if_small(small, bound_rows), "source_file")


def detail_records(cells: DataFrame, layouts: DataFrame, bound_rows: int) -> DataFrame:
    """``(source_file, line_no, rec_type)`` of every detail record."""
    joined = with_layout(cells, layouts.select("source_file", "pos_rectype"), bound_rows)
    rec = _rec_type(F.col("cells"))
    return joined.filter(is_detail(rec)).select("source_file", "line_no", rec.alias("rec_type"))


def detail_fields(cells: DataFrame, layouts: DataFrame, bound_rows: int,
                  tokens=MISSING_TOKENS, extra: tuple[str, ...] = ()) -> DataFrame:
    """The eight invoice-line fields of each detail row, as text.

    Each file is read through its own record-0 names; positions 28 and 29
    give the invoice date and quantity. A name absent from record 0 gives
    null, and exact missing tokens become null. White space is kept.
    """
    joined = with_layout(cells, layouts, bound_rows)
    cells_c = F.col("cells")

    def pick(pos: Column) -> Column:
        return null_if_missing(F.try_element_at(cells_c, pos), tokens)

    out = [F.col("source_file"), F.col("line_no")]
    for field in DETAIL_FIELDS:
        if field == "invoice_date_raw":
            pos = F.lit(DATE_POSITION + 1)
        elif field == "qty_raw":
            pos = F.lit(QTY_POSITION + 1)
        else:
            pos = F.col(f"pos_{field}")
        out.append(pick(pos).alias(field))
    out += [F.col(c) for c in extra]
    return joined.filter(is_detail(_rec_type(cells_c))).select(*out)


def validate_files(listing: DataFrame, layouts: DataFrame, details: DataFrame) -> DataFrame:
    """``(source_file, status, reason)`` for every listed file.

    A file is rejected when it has no records, no detail row, lacks one of
    the required names, or names position 28 or 29. Checks run in that
    order and the first failure is the reason; other files are unaffected.
    ``details`` holds the detail rows of every file (any header); a file
    with records always has record 0, so "no records" means "no layout".
    """
    counts = details.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_detail"))
    base = (listing.select("source_file")
            .join(layouts.select("source_file", "missing_names", "names_unnamed",
                                 F.lit(True).alias("has_records")), "source_file", "left")
            .join(counts, "source_file", "left"))
    reason = (F.when(F.col("has_records").isNull(), F.lit("empty file"))
              .when(F.coalesce(F.col("n_detail"), F.lit(0)) == 0, F.lit("no detail rows"))
              .when(F.size("missing_names") > 0,
                    F.concat(F.lit("missing columns: "), F.array_join("missing_names", ", ")))
              .when(F.col("names_unnamed"), F.lit("position 28 or 29 is named")))
    return base.select(
        "source_file",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )
