"""Upsert of a work-order export into the clean work-order table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.operators.cleaning import clean_work_orders
from fleetwise.schemas import WORK_ORDER_COLUMNS


def id_range(work_order_id: str) -> Column:
    """The range that a clean id lies in: its first three digits, a million ids; -1 for ids of another form."""
    digits = F.regexp_extract(work_order_id, r"^WO([0-9]{3})[0-9]{6}$", 1)
    return F.coalesce(digits.try_cast("int"), F.lit(-1))


def merge_work_orders(target: DataFrame, export: DataFrame) -> DataFrame:
    """Target rows whose cleaned id is not in the export, plus the export's
    rows (cleaned, one per id): new ids are inserted, existing ids replaced.

    Merging the same export again yields the same table.  Both sides are
    shuffled on the id once; the export is de-duplicated on the cleaned id.
    """
    incoming = clean_work_orders(export).filter(F.col("work_order_id").isNotNull()) \
        .dropDuplicates(["work_order_id"]).select(*WORK_ORDER_COLUMNS)
    kept = target.join(incoming.select("work_order_id"), "work_order_id", "left_anti").select(*WORK_ORDER_COLUMNS)
    return kept.unionByName(incoming)
