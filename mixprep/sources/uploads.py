"""Parse uploaded CSV files, given as a table with one row per line.

An upload is one series in up to three files, and every file has its own header and charset. Each
line is parsed independently against its file's header, so one huge file parallelizes as well as
many small ones.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    map_values,
    size,
    struct,
    transform,
    transform_values,
    translate,
    when,
)

from mixprep.functions import csv_fields as csv
from mixprep.operators.joins import lookup_join
from mixprep.sources.matrix_files import to_header_name
from mixprep.vocabulary import MEASURE_SUFFIXES, VEHICLES

FILE_KEYS = ("upload_id", "file_kind")

# Known columns and their parsers per file kind, date first. All other KPI columns are outcomes.
LAYOUTS = {
    "airings": {
        "airing_date": csv.parse_date,
        "airing_cost": csv.parse_money,
        "airing_estimated_value": csv.parse_money,
        "impressions": csv.parse_bigint,
        "local_cover_up": csv.parse_flag,
        "program_analysis": csv.parse_flag,
        "placement_type": csv.parse_text,
        "ad_length": csv.parse_int,
        "program_title": csv.parse_text,
    },
    "kpi": {"date": csv.parse_date},
    "vehicles": {
        "date": csv.parse_date,
        **{f"{name}_spend": csv.parse_money for name in VEHICLES},
        **{f"{name}_impressions": csv.parse_bigint for name in VEHICLES},
    },
}

# The parsed columns that hold impression counts.
AUDIENCE_COLUMNS = ("impressions", *(f"{name}_impressions" for name in VEHICLES))


def record_date(kinds: Sequence[str] = tuple(LAYOUTS)) -> Column:
    """Coalesce the parsed date columns of the given file kinds."""
    return coalesce(*dict.fromkeys(next(iter(LAYOUTS[kind])) for kind in kinds))


def get_required_headers(
    kpi: str = "Sales", measure: str = "cost"
) -> dict[str, list[str]]:
    """Return the columns required in each file kind to build a matrix for this KPI and measure."""
    measure_columns = (
        ["airing_cost", "airing_estimated_value"]
        if measure == "cost"
        else ["impressions"]
    )
    airing_columns = [
        "airing_date",
        *measure_columns,
        "local_cover_up",
        "program_analysis",
        "placement_type",
    ]
    return {
        "airings": [to_header_name(name) for name in airing_columns],
        "kpi": ["Date", kpi],
        "vehicles": [
            "Date",
            *(
                to_header_name(f"{name}_{MEASURE_SUFFIXES[measure]}")
                for name in VEHICLES
            ),
        ],
    }


def missing_headers(required: list[str] | Column) -> Column:
    """Return the ``required`` names missing from ``headings``, in order and comma-separated."""
    return array_join(array_except(lit(required), coalesce("headings", array())), ",")


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line`` number and ``headings``, with spaces as underscores.

    A header with malformed quoting yields an empty ``headings`` array.
    """
    first_line = F.min(struct("line_no", "file_charset", "line_bytes")).alias("first")
    text = csv.decode_line(
        csv.strip_byte_order_mark(col("line_bytes")), col("file_charset")
    )
    headings = transform(
        csv.split_fields(col("text")),
        lambda field: translate(csv.unescape(field), " ", "_"),
    )
    return (
        lines.groupBy(*FILE_KEYS)
        .agg(first_line)
        .select(*FILE_KEYS, "first.*")
        .withColumn("text", text)
        .select(
            *FILE_KEYS,
            col("line_no").alias("header_line"),
            coalesce(headings, array()).alias("headings"),
        )
    )


def get_record_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-empty data lines, joined with the header metadata for ``parse_records``.

    ``headers`` comes from ``file_headers`` and should be materialized or cached.
    """
    indexed_headers = headers.withColumns(_column_indexes())
    non_empty_lines = lines.filter(length("line_bytes") > 0)
    return lookup_join(
        non_empty_lines, indexed_headers, FILE_KEYS, spread_by="line_no"
    ).filter(col("line_no") > col("header_line"))


def parse_records(
    records: DataFrame,
    *kinds: str,
    exponents: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Parse ``get_record_lines`` output for the given file kinds into typed columns, in one pass.

    The result has the raw line, a ``status`` and the columns of the kinds' ``LAYOUTS``. KPI files
    also get ``outcomes``, a map from column name to number. Columns of other kinds are null.

    The status is ``bad`` for malformed quoting, a wrong field count or an invalid value, in which
    case all values are null. Otherwise it is ``undated`` or ``ok``. ``exponents`` allows scientific
    notation such as ``1e+05``. ``carried`` lists extra columns of the headers table to pass through.
    """
    records = records.filter(col("file_kind").isin(*kinds))
    steps = _parsing_steps(kinds, exponents)
    for step in steps:
        records = records.withColumns(step)
    return records.select(
        *FILE_KEYS, "line_no", "file_charset", "line_bytes", *carried, *steps[-1]
    )


@cache
def _parsing_steps(
    kinds: tuple[str, ...], exponents: bool
) -> tuple[Mapping[str, Column], ...]:
    """Build the projections that parse a line into typed values. Each depends on the previous one."""
    wrap_parser = csv.with_exponents if exponents else lambda parser: parser
    parsers = {
        name: wrap_parser(parser)
        for kind in kinds
        for name, parser in LAYOUTS[kind].items()
    }
    raw_fields = {
        f"{name}_text": csv.null_if_missing(get("fields", f"{name}_at"))
        for name in parsers
    }
    parsed_fields = {
        name: (csv.unescape if parser is csv.parse_text else parser)(
            col(f"{name}_text")
        )
        for name, parser in parsers.items()
    }
    parse_failures = [
        col(f"{name}_text").isNotNull() & col(name).isNull() for name in parsers
    ]
    if "kpi" in kinds:
        raw_fields["outcome_texts"] = when(
            col("file_kind") == "kpi", _outcome_field_map()
        )
        parse_number = wrap_parser(csv.parse_double)
        parsed_fields["outcomes"] = transform_values(
            "outcome_texts", lambda _, text: parse_number(text)
        )
        parse_failures.append(
            _count_non_null_values("outcomes") < _count_non_null_values("outcome_texts")
        )

    is_malformed = col("fields").isNull() | (size("fields") != col("field_count"))
    is_bad = col("bad")
    is_undated = record_date(kinds).isNull()
    status = when(is_bad, "bad").when(is_undated, "undated").otherwise("ok")
    return (
        {"text": csv.decode_line(col("line_bytes"), col("file_charset"))},
        {"fields": csv.split_fields(col("text"))},
        raw_fields,
        parsed_fields,
        {"bad": greatest(is_malformed, *parse_failures)},
        {
            "status": status,
            **{name: when(~is_bad, col(name)) for name in parsed_fields},
        },
    )


@cache
def _column_indexes() -> Mapping[str, Column]:
    """Build the field count and column indexes, evaluated once per file rather than per line."""
    indexes = {"field_count": size("headings")}
    for name in dict.fromkeys(name for layout in LAYOUTS.values() for name in layout):
        is_known = col("file_kind").isin(
            [kind for kind in LAYOUTS if name in LAYOUTS[kind]]
        )
        indexes[f"{name}_at"] = when(is_known, _header_index(lit(to_header_name(name))))
    return indexes


def _header_index(name: Column) -> Column:
    """Return the zero-based index of the first column with this name, or -1 if there is none."""
    return (array_position("headings", name) - 1).cast("int")


def _outcome_field_map() -> Column:
    """Map each column name except ``Date`` to its raw field value."""
    names = array_remove(array_distinct("headings"), "Date")
    raw_fields = transform(
        names, lambda name: csv.null_if_missing(get("fields", _header_index(name)))
    )
    return map_from_arrays(names, raw_fields)


def _count_non_null_values(map_column: str) -> Column:
    return size(array_compact(map_values(map_column)))
