"""Sheets whose columns are all there, but under other spellings, in another order or among others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch import schemas as S
from ledgermatch.functions.cells import trimmed


def _same_name(title: Column | str) -> Column:
    """A column title without regard to case and surrounding white space."""
    return F.lower(trimmed(F.lit(title)))


def _places(titles: Column, header: list[str]) -> Column:
    """Where each name of ``header`` stands among ``titles``; null unless each is there exactly once."""
    once = [F.size(titles) - F.size(F.array_remove(titles, _same_name(name))) == 1 for name in header]
    places = F.array(*[F.array_position(titles, _same_name(name)).cast("int") for name in header])
    return F.when(reduce(Column.__and__, once), places)


def mended_sheets(sheet_rows: DataFrame) -> DataFrame:
    """The same rows with the columns of a PO or an invoice in their usual order, under an accepted file name.

    Columns are found by title wherever they stand; others are dropped and cell values stay as they
    are. A sheet that has not all titles of exactly one kind, each once, loses its header, so that
    it is judged as an unsupported format. Titles are those of the file: one row may lack them.
    """
    titles = F.transform("header", _same_name)
    layouts = (
        sheet_rows.groupBy("source_file")
        .agg(F.max("header").alias("header"))
        .select("source_file", _places(titles, S.PO_HEADER).alias("_po"), _places(titles, S.INVOICE_HEADER).alias("_invoice"))
        .where(F.col("_po").isNull() != F.col("_invoice").isNull())
    )
    is_po = F.col("_po").isNotNull()
    places = F.coalesce("_po", "_invoice")

    def names(header: list[str]) -> Column:
        return F.array(*map(F.lit, header))

    header = F.when(is_po, names(S.PO_HEADER)).when(F.col("_invoice").isNotNull(), names(S.INVOICE_HEADER))
    cells = F.when(places.isNull(), F.col("cells")).otherwise(
        F.transform(places, lambda place: F.try_element_at("cells", place))
    )
    mended = {
        "file_name": F.when(is_po, F.lit(S.PO_FILE_PREFIX)).otherwise(F.lit(S.INVOICE_FILE_PREFIX)),
        "header": header,
        "cells": cells,
    }
    return sheet_rows.join(layouts, "source_file", "left").withColumns(mended).select(*sheet_rows.columns)
