"""Read CSV files with a common header directly into input DataFrames for ``build_matrix``.

These readers fail fast: the first value that cannot be parsed fails the job and is included in the
error. To read many files with different headers and quarantine bad records, see
``mixprep.sources.uploads``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from mixprep.functions.csv_fields import (
    Parser,
    parse_date,
    parse_double,
    null_if_missing,
    with_exponents,
)
from mixprep.sources.matrix_files import to_header_name
from mixprep.sources.uploads import LAYOUTS


def read_airings(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read an airing log. Unrecognized columns, such as series keys, remain strings."""
    return conform_to_layout(
        _read_text_fields(spark, path, encoding), LAYOUTS["airings"]
    )


def read_vehicles(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read daily vehicle reports. Unrecognized columns, such as series keys, remain strings."""
    return conform_to_layout(
        _read_text_fields(spark, path, encoding), LAYOUTS["vehicles"]
    )


def read_kpi(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    key_columns: Sequence[str] = (),
) -> DataFrame:
    """Read daily outcomes.

    All columns except the date and ``key_columns`` are parsed as doubles and validated only if used.
    """
    df = conform_to_layout(
        _read_text_fields(spark, path, encoding), {"date": parse_date}
    )
    outcome_columns = [
        name for name in df.columns if name not in (*key_columns, "date")
    ]
    return df.withColumns(
        {name: _parse_or_raise(name, parse_double) for name in outcome_columns}
    )


def conform_to_layout(df: DataFrame, layout: Mapping[str, Parser]) -> DataFrame:
    """Rename and parse the string columns in ``layout``. Spaces in headers become underscores."""
    df = df.toDF(*(name.replace(" ", "_") for name in df.columns))
    typed_columns = {
        to_header_name(name): _parse_or_raise(to_header_name(name), layout[name]).alias(
            name
        )
        for name in layout
    }
    return df.select(
        *(typed_columns.get(name, col(f"`{name}`")) for name in df.columns)
    )


def _read_text_fields(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    return spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        encoding=encoding,
        escape='"',
        mode="FAILFAST",
    )


def _parse_or_raise(name: str, parser: Parser) -> Column:
    text = null_if_missing(col(f"`{name}`"))
    parse_error = raise_error(concat(lit(f"Invalid {name}: "), text))
    return when(text.isNotNull(), coalesce(with_exponents(parser)(text), parse_error))
