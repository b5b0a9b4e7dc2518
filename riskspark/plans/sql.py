"""Parameterised read-only SQL over the application tables."""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import DataFrame

from riskspark.sources.tables import APP_TABLES, Tables

READ_ONLY_STARTS = ("select", "with", "values", "table", "from")


def sql_access(tables: Tables, query: str, args: dict | None = None) -> DataFrame:
    """Run ``query`` with named parameters over the eight tables registered as temporary views.

    Only queries are accepted: the text must also parse as a subquery, which no
    insert or command does, however it begins. Nothing runs before that check.
    """
    head = query.lstrip().split(None, 1)[0].lower() if query.strip() else ""
    if head not in READ_ONLY_STARTS:
        raise ValueError("only read-only queries are accepted")
    for name in APP_TABLES:
        tables.get(name).createOrReplaceTempView(name)
    query = query.strip().removesuffix(";")
    try:
        tables.spark.sql(f"SELECT * FROM (\n{query}\n)", args=args or {})
    except ParseException as error:
        raise ValueError("only read-only queries are accepted") from error
    return tables.spark.sql(query, args=args or {})


# Risks per status at or above a score, with their average score: an example of a parameterised query.
RISKS_BY_STATUS_QUERY = """
SELECT status, count(*) AS risks, round(avg(probability * impact), 2) AS avg_score
FROM risks
WHERE probability * impact >= :min_score
GROUP BY status
"""
