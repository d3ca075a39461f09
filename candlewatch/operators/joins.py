"""Join helpers that decide whether to broadcast a derived DataFrame based on its measured size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from candlewatch.session import BROADCAST_BYTES_CONF, checkpoint, get_setting

_BYTES_PER_VALUE = 16


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialized DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame can be broadcast."""
        return self._fits(self.n_bytes)

    def join_side(self, df: DataFrame | None = None) -> DataFrame:
        """Return this DataFrame, or a similarly sized ``df``, with a broadcast hint if small or a sort-merge hint if not."""
        df = self.rows if df is None else df
        return broadcast(df) if self.is_small else df.hint("merge")

    def narrow(self, large_df: DataFrame, *join_keys: str) -> DataFrame:
        """Prefilter ``large_df`` with a broadcast semi join on the hash of ``join_keys``.

        This is only an optimization, so unmatched rows may remain. If the hashes cannot be broadcast,
        ``large_df`` is returned unchanged to avoid a shuffle.
        """
        if not self._fits(self.n_rows * _BYTES_PER_VALUE):
            return large_df
        hash_expr = f"xxhash64({', '.join(join_keys)})"
        key_hashes = broadcast(self.rows.selectExpr(f"{hash_expr} AS _wanted"))
        return large_df.join(key_hashes, expr(f"{hash_expr} = _wanted"), "left_semi")

    def _fits(self, n_bytes: int) -> bool:
        spark = self.rows.sparkSession
        broadcast_disabled = spark.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        return not broadcast_disabled and n_bytes <= get_setting(
            spark, BROADCAST_BYTES_CONF
        )


def checkpoint_with_size(df: DataFrame) -> SizedDataFrame:
    """Checkpoint ``df`` and compute its row count and estimated size."""
    df = checkpoint(df)
    return SizedDataFrame(
        df,
        *df.selectExpr("count(*)", f"coalesce(sum({row_size_expr(df)}), 0)").collect()[
            0
        ],
    )


def row_size_expr(df: DataFrame) -> str:
    """Return a SQL expression that estimates the size of a row of ``df`` in bytes."""
    return " + ".join(
        _column_size_expr(f"`{field.name}`", field.dataType) for field in df.schema
    )


def _column_size_expr(column: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _column_size_expr(f"{column}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, StringType):
        return f"{_BYTES_PER_VALUE} + coalesce(octet_length({column}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"{_BYTES_PER_VALUE}L * (1 + coalesce(array_size({column}), 0))"
    if isinstance(data_type, AtomicType):
        return str(_BYTES_PER_VALUE)
    raise TypeError(f"cannot measure {column} of type {data_type.simpleString()}")
