"""CSV export of the audit log.

The file layout follows what a spreadsheet expects from the portal's
export: one header row, a field quoted only when it holds a comma, a quote
or a line break, quotes doubled, NULL as an empty field and CRLF line ends.
Each line is assembled with built-in string functions and written with the
text writer, which keeps line breaks inside quoted values exactly as they
are (the CSV writer would rewrite them to the line separator).

The header travels as the first row of the first partition of a globally
sorted write, so the folder's part files read in name order give the
header and then the rows in order, without funnelling rows through one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_END = "\r\n"


def csv_field(value: Column) -> Column:
    """One CSV field: empty for NULL, quoted (quotes doubled) when it holds , \" CR or LF."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\\r\\n]'), quoted).otherwise(text)


def csv_line(columns: list) -> Column:
    return F.concat_ws(",", *[csv_field(F.col(c) if isinstance(c, str) else c) for c in columns])


def write_csv_with_header(df: DataFrame, columns: list[str], headers: list[str], order: list[str],
                          path: str) -> None:
    """Write ``columns`` of ``df`` below one header row, sorted descending by ``order`` (columns of df)."""
    keys = [f"_o{i}" for i in range(len(order))]
    body = df.select(F.lit(1).alias("_part"), *[F.col(c).alias(k) for c, k in zip(order, keys)],
                     csv_line(columns).alias("value"))
    header = body.sparkSession.createDataFrame([(headers,)], "h array<string>").select(
        F.lit(0).alias("_part"), *[F.lit(None).cast(body.schema[k].dataType).alias(k) for k in keys],
        csv_line([F.col("h")[i] for i in range(len(headers))]).alias("value"))
    sort = [F.col("_part").asc()] + [F.col(k).desc_nulls_last() for k in keys]
    header.unionByName(body).orderBy(*sort).select("value").write.option("lineSep", LINE_END).text(path)
