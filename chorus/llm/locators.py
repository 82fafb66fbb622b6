"""Tell rows apart that repeat an id, or have none, so that a stage can drop single rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.session import stored

ROW = "_located_row"


def located(documents: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``documents`` with ``ROW``: its id and its place in the stored files, in the order of ids, null last.

    A table that isn't read straight from files is written to the shared folder first.
    """
    row = F.struct(
        F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"),
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"),
    )
    try:
        return documents.select("*", row.alias(ROW))
    except AnalysisException:
        return stored(documents).select("*", row.alias(ROW))


def drop_found(documents: DataFrame, find: Callable[[DataFrame], DataFrame], doc_id: str = "doc_id") -> DataFrame:
    """``documents`` without the rows whose locators ``find`` returns as column ``doc_id``.

    ``find`` gets the documents with their locators in column ``ROW``.
    """
    rows = located(documents, doc_id)
    dropped = find(rows).select(F.col("doc_id").alias("_dropped_row"))
    return rows.join(dropped, F.col(ROW) == F.col("_dropped_row"), "left_anti").drop(ROW)
