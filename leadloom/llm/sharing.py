"""Helpers for broadcasting small tables, and models along with their code, to executors."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def broadcast_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame with a broadcast join hint from a bounded list of rows.

    Passing the rows as Arrow embeds them in the query plan. A plain list would start separate
    Python workers on every executor each time it is read.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return broadcast(
        spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))
    )


def broadcast_with_code[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object of bounded size along with its code, using cloudpickle.

    A plain broadcast would pickle its class by reference only.
    """
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload(bytes):
    """Pickled bytes that deserialize to the original object when this wrapper is unpickled."""

    def __reduce_ex__(self, _protocol: int):
        return pickle.loads, (bytes(self),)
