"""Parse candles from JSON Lines dumps of a document store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from candlewatch.config import CANDLE_KEY, OHLCV_COLUMNS
from candlewatch.functions import strict_json
from candlewatch.functions.market import finite_or_null
from candlewatch.functions.times import parse_iso
from candlewatch.operators.windows import first_per_group

# String fields are read as variants to distinguish the string "1" from the number 1.
_VARIANT_FIELDS = "_id struct<`$oid`: variant>, timestamp struct<`$date`: variant>, exchange variant, coinName variant"
_DOCUMENT_SCHEMA = ", ".join(
    [_VARIANT_FIELDS, *(f"{name} double" for name in OHLCV_COLUMNS)]
)

_REJECT_REASON_SQL = """CASE WHEN trim(line_text) = '' THEN 'blank'
                  WHEN NOT is_object THEN 'not_an_object'
                  WHEN object_id IS NULL THEN 'bad_id'
                  WHEN exchange IS NULL THEN 'bad_exchange'
                  WHEN symbol IS NULL THEN 'bad_symbol'
                  WHEN ts IS NULL THEN 'bad_time' END"""


def parse(lines: DataFrame) -> DataFrame:
    """Parse each line into candle columns, with a ``reason`` if it is rejected. Only rejected lines keep their raw text.

    An OHLCV value that is missing or not a finite number becomes null and does not cause the line to be rejected.
    """
    line_text = col("line_text")
    documents_df = lines.withColumn(
        "document", strict_json.parse(line_text, _DOCUMENT_SCHEMA)
    )
    field_exprs = {
        "is_object": strict_json.is_single_value(line_text, "{"),
        "object_id": strict_json.string_value(col("document._id.`$oid`")),
        "exchange": strict_json.string_value(col("document.exchange")),
        "symbol": strict_json.string_value(col("document.coinName")),
        "ts": parse_iso(strict_json.string_value(col("document.timestamp.`$date`"))),
    }
    ohlcv_exprs = {
        name: finite_or_null(col(f"document.{name}")) for name in OHLCV_COLUMNS
    }
    validated_df = documents_df.withColumns(field_exprs | ohlcv_exprs).withColumn(
        "reason", expr(_REJECT_REASON_SQL)
    )
    return validated_df.withColumn(
        "line_text", when(isnotnull("reason"), line_text)
    ).drop("document", "is_object")


def candles(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate valid lines to one candle per exchange, symbol and timestamp, keeping the earliest-created document."""
    deduplicated_df = first_per_group(
        parsed_df.filter("reason IS NULL"), CANDLE_KEY, "object_id", "line_id"
    )
    return deduplicated_df.select(*CANDLE_KEY, *OHLCV_COLUMNS, "object_id", "line_id")
