"""The headed CSV exchange format of the listing history.

Ten columns in a fixed order; quotes inside a field are doubled and fields
may span lines.  A null is written as an empty unquoted field and empty
text as ``""``, so the reader can keep the two apart: it maps only the
unquoted empty field to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.schemas import EXCHANGE, EXCHANGE_COLUMNS

_COMMON = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}
# Parser value for an unquoted empty field; a NUL character never occurs as
# a whole field of listing text, so no real value is read as null.
_UNQUOTED_EMPTY = "\u0000"


def iso_time(ts: Column | str) -> Column:
    """ISO text of a timestamp, with microseconds only when they are not zero."""
    c = F.col(ts) if isinstance(ts, str) else ts
    fraction = F.date_format(c, "SSSSSS")
    return F.concat(
        F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(fraction != F.lit("000000"), F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
    )


def to_exchange(listings: DataFrame) -> DataFrame:
    """The ten exchange columns of a listings table; the time becomes ISO text."""
    cols = [F.col(c) for c in EXCHANGE_COLUMNS[:-1]]
    return listings.select(*cols, iso_time("observed_at").alias("timestamp"))


def write_listings_csv(exchange: DataFrame, path: str, single_file: bool = False) -> bool:
    """Overwrite ``path`` with a headed CSV of ``exchange``; write nothing for no rows.

    Returns whether anything was written.  The export is a folder of part
    files, each with the header, written in parallel; ``single_file``
    gathers the rows into one file for a small hand-off and should stay off
    for large tables, since it routes every row through one task.
    """
    if exchange.isEmpty():
        return False
    out = exchange.coalesce(1) if single_file else exchange
    out.write.mode("overwrite").options(**_COMMON).csv(path)
    return True


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed exchange CSV with the fixed schema; bad numbers become null."""
    return (
        spark.read.schema(EXCHANGE)
        .options(**_COMMON)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("nullValue", _UNQUOTED_EMPTY)
        .csv(path)
    )
