"""The standing reports as files: their text, their order, and that they change over together."""

from __future__ import annotations

import csv
import datetime as dt
import glob
from decimal import Decimal

from duck_tables import duck_views, rows_of
from helpers import new_store, store_frames

from ledgerline import jobs
from ledgerline.plans.published_reports import PUBLISH_REPORTS_SQL, STANDING_REPORTS, publish_reports


def file_of(published, report: str) -> str:
    (folder,) = published.manifest()[report]
    (path,) = glob.glob(f"{folder}/part-*")
    return path


def test_published_reports_match_sql(spark, data_dir):
    for folder in (f"{data_dir}/odd", f"{data_dir}/sf0.001"):
        expected = rows_of(duck_views(folder).execute(PUBLISH_REPORTS_SQL).fetchall())
        assert rows_of(jobs.publish_reports(spark, folder).collect()) == expected


def test_each_report_is_one_file_that_reads_back_as_the_report(spark):
    store = store_frames(
        spark, shop_regions=[(1, 'North, "upper"')], shop_countries=[(1, "A\nB", 1), (2, "Spain", 1)],
        shop_customers=[(1, "Bo", 'Lund, "Jr"', "G", "M", 1), (2, "Ana", "Sousa", None, "V", 2)],
        shop_products=[(1, "Gold", Decimal("12345678.90"), 1)],
        shop_order_details=[(1, 1, 1, dt.date(2021, 5, 3), 1000), (2, 2, 1, dt.date(2021, 5, 9), None)])
    published = new_store(spark)
    lines = publish_reports(store, published).collect()
    assert published.tables() == sorted(STANDING_REPORTS) and published.latest_version() == 1
    for name, report in STANDING_REPORTS.items():
        with open(file_of(published, name), newline="", encoding="utf-8") as file:
            text = file.read()
        assert text == "".join(row["Line"] + "\n" for row in lines if row["Report"] == name)
        frame = report(store)
        expected = [["" if value is None else f"{value:.1f}" if isinstance(value, float) else str(value) for value in row]
                    for row in frame.collect()]
        assert list(csv.reader(text.splitlines(keepends=True))) == [frame.columns, *expected]


def test_a_new_publication_replaces_all_reports_and_an_empty_store_gives_headers(spark):
    published = new_store(spark)
    first = publish_reports(store_frames(spark), published)
    assert [row["LineNo"] for row in first.collect()] == [1] * len(STANDING_REPORTS)
    before = published.manifest()
    publish_reports(store_frames(spark, shop_regions=[(1, "North")]), published)
    assert all(published.manifest()[name] != before[name] for name in STANDING_REPORTS)
