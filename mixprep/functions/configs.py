"""Expressions that merge a JSON config with the default matrix settings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    sha2,
    struct,
    to_json,
    transform,
    when,
)

# Config keys, and the KPI used when the config does not specify one.
MEASURE_KEY = "mediaCategoryIndependentVariable"
KPI_KEY = "dependentVariable"
DAY_OF_WEEK_KEY = "includeDayOfWeekVariable"
DEFAULT_KPI = "Sales"


def parse_config_settings(json_text: Column) -> Column:
    """Parse a JSON config into a struct of ``measure``, ``kpi_name`` and ``day_of_week``.

    Returns null unless ``json_text`` is a JSON object. Any measure other than ``impressions`` is
    treated as cost. If the day-of-week key is present, only ``true`` or 1 enables it. ``kpi_name``
    is null if the configured value is not a string.
    """
    keys = json_object_keys(json_text)

    def apply_defaults(config: Column) -> Column:
        def get_or_default(key: str, value: Column, default: str | bool) -> Column:
            return when(array_contains(keys, key), value).otherwise(default)

        # Strings keep their quotes in JSON, which distinguishes them from numbers and booleans.
        kpi = config[KPI_KEY]
        day_of_week_json = to_json(config[DAY_OF_WEEK_KEY])
        kpi_name = when(to_json(kpi).startswith('"'), kpi.cast("string"))
        day_of_week_enabled = day_of_week_json.isin("true", "1", "1.0").eqNullSafe(True)
        measure = when(config[MEASURE_KEY] == "impressions", "impressions").otherwise(
            "cost"
        )
        settings = struct(
            measure.alias("measure"),
            get_or_default(KPI_KEY, kpi_name, DEFAULT_KPI).alias("kpi_name"),
            get_or_default(DAY_OF_WEEK_KEY, day_of_week_enabled, True).alias(
                "day_of_week"
            ),
        )
        return when(config.isNotNull(), settings)

    return transform(array(_parse_config(json_text)), apply_defaults)[0]


def _parse_config(json_text: Column) -> Column:
    """Parse the known keys of a JSON object, returning null for any other input.

    Spark ignores trailing content after the first JSON value. To detect it, the input is wrapped in
    an array and followed by a sentinel element that must parse intact. The sentinel holds a hash of
    the input, so the input cannot forge it.
    """
    fields_ddl = (
        f"{MEASURE_KEY}: string, {KPI_KEY}: variant, {DAY_OF_WEEK_KEY}: variant"
    )
    checksum = sha2(json_text, 256)
    items = from_json(
        concat(lit("["), json_text, lit(',{"seal":"'), checksum, lit('"}]')),
        f"array<struct<{fields_ddl}, seal: string>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return when(get(items, 1)["seal"] == checksum, get(items, 0))
