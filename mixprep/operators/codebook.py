"""Dictionary-encode frequently repeated strings to reduce shuffle size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    format_string,
    lit,
    monotonically_increasing_id,
    octet_length,
    substr,
)

from mixprep.session import materialize

# Limit the number and byte length of dictionary entries to bound the size of the broadcast table.
MAX_CODES = 4_096
MAX_NAME_BYTES = 128

# Prefix for values missing from the dictionary, so they can never collide with a code.
_LITERAL_PREFIX = "="


class DictionaryEncoder:
    """Encode the most frequent values of string columns. Other values are kept as literals.

    Two encoded values are equal if and only if the originals are, and nulls are preserved, so
    encoded columns can be used as grouping and join keys.
    """

    def __init__(self, rows: DataFrame, *columns: str) -> None:
        values = rows.select(explode(array(*columns)).alias("_name"))
        counts = (
            values.filter(octet_length("_name") <= MAX_NAME_BYTES)
            .groupBy("_name")
            .count()
        )
        top_values = counts.orderBy(desc("count"), "_name").limit(MAX_CODES)
        code = format_string("%03x", monotonically_increasing_id())
        self._codes = broadcast(
            materialize(top_values.select("_name", code.alias("_code")))
        )

    def encode(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the values in ``columns`` with their codes."""
        for column in columns:
            encoded = coalesce("_code", concat(lit(_LITERAL_PREFIX), column))
            joined = rows.join(self._codes, col(column) == col("_name"), "left")
            rows = joined.withColumn(column, encoded).drop("_name", "_code")
        return rows

    def decode(self, rows: DataFrame, column: str) -> DataFrame:
        """Restore the original values of a column produced by ``encode``."""
        decoded = coalesce("_name", substr(column, lit(len(_LITERAL_PREFIX) + 1)))
        joined = rows.join(self._codes, col(column) == col("_code"), "left")
        return joined.withColumn(column, decoded).drop("_name", "_code")
