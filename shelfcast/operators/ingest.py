"""From detail fields to staging rows and first-wins line items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.cleaning import DATE_FORMATS, parse_date, parse_decimal
from shelfcast.functions.pricing import PROMO_THRESHOLD, discount_pct, promo_flag
from shelfcast.schemas import LINE_ITEM_COLUMNS, STAGING_COLUMNS
from shelfcast.session import BROADCAST_MAX_ROWS

KEY = ["invoice_num", "sku_id"]


def clean_numbers(fields: DataFrame) -> DataFrame:
    """``qty``, ``reg_unit`` and ``net_unit`` as decimals, null when not numeric."""
    return fields.select(
        "source_file", "line_no",
        parse_decimal(F.col("qty_raw")).alias("qty"),
        parse_decimal(F.col("reg_unit_raw")).alias("reg_unit"),
        parse_decimal(F.col("net_unit_raw")).alias("net_unit"),
    )


def clean_dates(fields: DataFrame, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    return fields.select("source_file", "line_no",
                         parse_date(F.col("invoice_date_raw"), formats).alias("invoice_date"))


def staging_rows(fields: DataFrame, formats: Sequence[str] = DATE_FORMATS,
                 loaded_at=None) -> DataFrame:
    """Staging rows: complete detail lines, duplicates kept, numbers parsed.

    A line stays when it has an invoice number, a valid date, a product id
    and a numeric quantity; missing or bad prices and zero or negative
    quantities stay. Text columns keep the field text as read.
    """
    qty = parse_decimal(F.col("qty_raw"))
    complete = (F.col("inv_num").isNotNull() & F.col("sku_id_raw").isNotNull()
                & parse_date(F.col("invoice_date_raw"), formats).isNotNull() & qty.isNotNull())
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    return fields.filter(complete).select(
        "source_file", "line_no", "inv_num", "invoice_date_raw", "sku_id_raw",
        "description_raw", "brand_raw",
        qty.alias("qty_raw"),
        parse_decimal(F.col("reg_unit_raw")).alias("reg_unit_raw"),
        parse_decimal(F.col("net_unit_raw")).alias("net_unit_raw"),
        stamp.cast("timestamp").alias("inserted_at"),
    ).select(*STAGING_COLUMNS)


def line_items(staging: DataFrame, formats: Sequence[str] = DATE_FORMATS,
               threshold: int = PROMO_THRESHOLD) -> DataFrame:
    """Staging rows as typed line items with discount and promotion flag."""
    pct = discount_pct(F.col("reg_unit_raw"), F.col("net_unit_raw"))
    return staging.select(
        "source_file", "line_no",
        F.col("inv_num").alias("invoice_num"),
        parse_date(F.col("invoice_date_raw"), formats).alias("invoice_date"),
        F.col("sku_id_raw").alias("sku_id"),
        F.col("description_raw").alias("description"),
        F.col("qty_raw").alias("units"),
        F.col("reg_unit_raw").alias("reg_unit_price"),
        F.col("net_unit_raw").alias("net_unit_price"),
        pct.alias("discount_pct"),
    ).withColumn("promo_flag", promo_flag(F.col("discount_pct"), threshold)).select(*LINE_ITEM_COLUMNS)


def first_wins(lines: DataFrame, order: Sequence[str] = ("source_file", "line_no"),
               key: Sequence[str] = KEY) -> DataFrame:
    """Keep the first line per key by ``order``; later copies are dropped.

    Implemented as ``min(struct(order..., rest...))`` per key: a plain
    aggregate with map-side partial aggregation, so a key repeated a huge
    number of times is collapsed before the shuffle instead of landing whole
    in one task. The order columns must identify a line uniquely.
    """
    order = list(order)
    key = list(key)
    rest = [c for c in lines.columns if c not in order and c not in key]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = lines.groupBy(*key).agg(F.min(packed).alias("_w"))
    return agg.select(*key, *[F.col(f"_w.{c}").alias(c) for c in order + rest])


def not_stored(incoming: DataFrame, stored: DataFrame, key: Sequence[str] = KEY,
               incoming_rows: int | None = None) -> DataFrame:
    """Incoming rows whose key has no stored row; stored rows always win.

    With ``incoming_rows``, a proven bound on the incoming rows under the
    broadcast limit, the incoming keys are broadcast to filter the stored
    keys map-side first: an incremental load then never shuffles the whole
    fact table, only the few stored keys that collide with new ones.
    """
    key = list(key)
    if incoming_rows is not None and incoming_rows <= BROADCAST_MAX_ROWS:
        new_keys = incoming.select(*key)
        candidates = within_range(stored.select(*key), incoming, key[0])
        colliding = candidates.join(F.broadcast(new_keys), key, "left_semi")
        return incoming.join(colliding, key, "left_anti")
    return incoming.join(stored.select(*key), key, "left_anti")


def within_range(stored: DataFrame, incoming: DataFrame, col: str) -> DataFrame:
    """Stored rows whose ``col`` lies within the incoming rows' range.

    A necessary condition for any match, stated with literal bounds so the
    Parquet reader can skip row groups whose statistics fall outside; when
    values grow over time (invoice numbers, dated file names) an incremental
    load then reads only the recent part of the stored table.
    """
    lo, hi = incoming.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return stored.limit(0)
    return stored.filter(F.col(col).between(F.lit(lo), F.lit(hi)))


def stored_file_counts(listing: DataFrame, stored: DataFrame) -> DataFrame:
    """``(source_file, stored_rows, skip)`` for each listed file.

    A file is already loaded when its exact base name has a stored row,
    even if its content changed since.
    """
    counts = stored.groupBy("source_file").agg(F.count(F.lit(1)).alias("stored_rows"))
    return (listing.select("source_file").join(counts, "source_file", "left")
            .select("source_file",
                    F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long").alias("stored_rows"))
            .withColumn("skip", F.col("stored_rows") > 0))


def load_audit(staging: DataFrame, inserted: DataFrame, files: DataFrame) -> DataFrame:
    """``(source_file, staged_rows, inserted_rows, skipped_rows)`` per file."""
    staged = staging.groupBy("source_file").agg(F.count(F.lit(1)).alias("staged_rows"))
    ins = inserted.groupBy("source_file").agg(F.count(F.lit(1)).alias("inserted_rows"))
    out = (files.select("source_file").join(staged, "source_file", "left")
           .join(ins, "source_file", "left"))
    s = F.coalesce(F.col("staged_rows"), F.lit(0)).cast("long")
    i = F.coalesce(F.col("inserted_rows"), F.lit(0)).cast("long")
    return out.select("source_file", s.alias("staged_rows"), i.alias("inserted_rows"),
                      (s - i).alias("skipped_rows"))
