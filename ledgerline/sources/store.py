"""The stored shop database: six Parquet tables read with their fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schema import SHOP_SCHEMAS


def read_shop_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``{folder}/{name}.parquet`` with the table's fixed schema."""
    return spark.read.schema(SHOP_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


@dataclass(frozen=True)
class ShopStore:
    """The six stored tables.  Frames are lazy; only the ones a job uses are scanned."""

    regions: DataFrame
    countries: DataFrame
    customers: DataFrame
    categories: DataFrame
    products: DataFrame
    order_details: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "ShopStore":
        def read(name: str) -> DataFrame:
            return read_shop_table(spark, folder, name)

        return cls(
            regions=read("shop_regions"), countries=read("shop_countries"),
            customers=read("shop_customers"), categories=read("shop_categories"),
            products=read("shop_products"), order_details=read("shop_order_details"),
        )

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "ShopStore":
        return cls(
            regions=tables["shop_regions"], countries=tables["shop_countries"],
            customers=tables["shop_customers"], categories=tables["shop_categories"],
            products=tables["shop_products"], order_details=tables["shop_order_details"],
        )

    def tables(self) -> dict[str, DataFrame]:
        """Stored table name -> frame, parents before children."""
        return {
            "shop_regions": self.regions, "shop_countries": self.countries,
            "shop_customers": self.customers, "shop_categories": self.categories,
            "shop_products": self.products, "shop_order_details": self.order_details,
        }

    def order_lines(self) -> DataFrame:
        """Order lines with rows repeated under one OrderID counted once.

        Repeats are exact copies (an append that ran twice), so keeping any
        one of them is the same as keeping all distinct rows.
        """
        return self.order_details.dropDuplicates(["OrderID"])
