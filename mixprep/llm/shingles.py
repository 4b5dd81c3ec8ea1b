"""Column expressions for splitting text into words and hashing word shingles."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    when,
    xxhash64,
)


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(r"\S+"), 0)


def shingle_hashes(word_list: Column, size: int) -> Column:
    """Return the XXH64 hash (seed 42) of each space-joined shingle of ``size`` words, in order.

    A list with fewer than ``size`` words produces one shingle, and an empty list produces none.
    """
    if size < 1:
        raise ValueError("A shingle needs at least one word")

    def hash_shingles(tokens: Column) -> Column:
        word_count = F.size(tokens)
        starts = sequence(lit(0), greatest(word_count - size, lit(0)))

        def build_shingle(start: Column) -> Column:
            return concat_ws(
                " ", *(get(tokens, start + offset) for offset in range(size))
            )

        hashes = transform(starts, lambda start: xxhash64(build_shingle(start)))
        return when(word_count > 0, hashes).otherwise(array().cast("array<bigint>"))

    return evaluate_once(word_list, hash_shingles)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, preventing Spark from recomputing ``value`` at every reference."""
    return transform(array(value), func)[0]
