"""The standing sales reports as comma-separated files, one per report, replaced together."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.ordering import assign_ordered_ids
from ledgerline.plans import reports
from ledgerline.plans.normalize import _ALL
from ledgerline.session import checkpointed
from ledgerline.sources.store import ShopStore
from ledgerline.sources.tablestore import TableStore

STANDING_REPORTS = {
    "sales_by_customer": reports.sales_by_customer,
    "sales_by_region": reports.sales_by_region,
    "sales_by_country": reports.sales_by_country,
    "country_rank_in_region": reports.country_rank_in_region,
    "top_country_per_region": reports.top_country_per_region,
    "quarterly_customer_sales": reports.quarterly_customer_sales,
    "top_customers_per_quarter": reports.top_customers_per_quarter,
    "monthly_sales_rank": reports.monthly_sales_rank,
    "longest_order_gap": reports.longest_order_gap,
}


def _field(field: T.StructField) -> Column:
    """One value as text: quoted where needed, doubles without an exponent, nulls empty."""
    text = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.DoubleType):
        # Reports round to two decimals at most; the decimal's zeros go but for one.
        text = F.regexp_replace(text.cast("decimal(38,6)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    else:
        text = text.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def report_lines(store: ShopStore) -> DataFrame:
    """(Report, LineNo, Line) of all standing reports in their row order; line 1 is the header.

    The reports run as one job, so they share their scans and exchanges.
    """
    built = {name: report(store) for name, report in STANDING_REPORTS.items()}
    rows = [frame.select(F.lit(name).alias("Report"), F.monotonically_increasing_id().alias("at"),
                         F.concat_ws(",", *map(_field, frame.schema)).alias("Line")) for name, frame in built.items()]
    headers = store.regions.sparkSession.createDataFrame(
        [(name, -1, ",".join(frame.columns)) for name, frame in built.items()], "Report string, at bigint, Line string")
    placed = assign_ordered_ids(reduce(DataFrame.unionByName, rows, headers), ["Report", "at"], "n")
    starts = placed.where("at = -1").select("Report", F.col("n").alias("start"))  # one row per report
    return placed.join(F.broadcast(starts), "Report").select(
        "Report", (F.col("n") - F.col("start") + 1).alias("LineNo"), "Line")


def publish_reports(store: ShopStore, published: TableStore) -> DataFrame:
    """Write each standing report to a file of its own and return the files' records.

    ``published`` holds text files under the reports' names and nothing else.
    All reports change over in one version, so no reader sees old beside new.
    A report is one file, so one task writes it, sorted outside of memory.
    """
    lines = checkpointed(report_lines(store))
    folder = f"{published.root}/data/{uuid.uuid4().hex}"
    (lines.repartition("Report").sortWithinPartitions("Report", "LineNo").select("Report", "Line")
     .write.mode("errorifexists").partitionBy("Report").text(folder))
    published.publish(replaced={name: f"{folder}/Report={name}" for name in STANDING_REPORTS})
    return lines.orderBy("Report", "LineNo")


_COLUMNS = {
    "sales_by_customer": "Name Total", "sales_by_region": "Region Total", "sales_by_country": "Country CountryTotal",
    "country_rank_in_region": "Region Country CountryTotal CountryRegionalRank",
    "top_country_per_region": "Region Country CountryTotal CountryRegionalRank",
    "quarterly_customer_sales": "Quarter Year CustomerID Total",
    "top_customers_per_quarter": "Quarter Year CustomerID Total CustomerRank",
    "monthly_sales_rank": "Month Total TotalRank",
    "longest_order_gap": "CustomerID FirstName LastName Country OrderDate PreviousOrderDate MaxDaysWithoutOrder",
}


def _lines_sql(name: str, columns: list[str]) -> str:
    texts = [f"CAST({column} AS VARCHAR)" for column in columns]
    fields = ", ".join(f"""coalesce(CASE WHEN regexp_matches({text}, '[,"\\r\\n]')
      THEN '"' || replace({text}, '"', '""') || '"' ELSE {text} END, '')""" for text in texts)
    return f"""SELECT '{name}' AS Report, 1 AS LineNo, '{','.join(columns)}' AS Line
UNION ALL SELECT '{name}', 1 + row_number() OVER (), concat_ws(',', {fields})
FROM ({getattr(reports, name.upper() + '_SQL')})"""


PUBLISH_REPORTS_SQL = f"""WITH {_ALL}, shop_regions AS (SELECT * FROM regions),
shop_countries AS (SELECT * FROM countries), shop_customers AS (SELECT * FROM customers),
shop_categories AS (SELECT * FROM categories), shop_products AS (SELECT * FROM products),
shop_order_details AS (SELECT * FROM facts)
SELECT Report, LineNo, Line FROM ({' UNION ALL '.join(
    f'({_lines_sql(name, columns.split())})' for name, columns in _COLUMNS.items())})
ORDER BY Report, LineNo"""
