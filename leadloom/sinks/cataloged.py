"""A date-partitioned table registered in the session catalog so analysts can query it by name."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from leadloom.bounded import distinct_dates
from leadloom.sinks.dated import DatePartitionedTable
from leadloom.workspace import scratch_folder


@dataclass(frozen=True)
class CatalogTable:
    """A catalog-backed equivalent of :class:`DatePartitionedTable`, in the default table format."""

    spark: SparkSession
    name: str
    schema: StructType
    date_column: str

    def dates(self) -> list[date]:
        """Return the dates that have rows, in ascending order."""
        return distinct_dates(self.read(), self.date_column)

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the given dates (all by default). The result is empty if the table is missing."""
        if not self.spark.catalog.tableExists(self.name):
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.table(self.name).selectExpr(*self.schema.names)
        return (
            df if dates is None else df.filter(col(self.date_column).isin(list(dates)))
        )

    def replace(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, creating the table if it is missing.

        Rows are staged by date first, so an invalid row fails the write before the table changes.
        """
        with scratch_folder(self.spark) as scratch:
            staging_table = DatePartitionedTable(
                self.spark, scratch, self.schema, self.date_column, compact=False
            )
            staging_table.append(df, dates)
            if not self.spark.catalog.tableExists(self.name):
                staging_table.read([]).write.partitionBy(self.date_column).saveAsTable(
                    self.name
                )

            # INSERT matches columns by position, so select them in the target table's order.
            columns = self.spark.table(self.name).drop(self.date_column).columns
            for day in dates:
                target = f"IDENTIFIER(:name) PARTITION ({self.date_column} = '{day}')"
                partition_df = staging_table.read([day]).select(*columns)
                insert_sql = f"INSERT OVERWRITE {target} SELECT * FROM {{content}}"
                self.spark.sql(insert_sql, {"name": self.name}, content=partition_df)
