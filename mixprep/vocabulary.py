"""Column names and constants shared across the library."""

# The default series key: one matrix and one model per advertiser.
ADVERTISER_KEY = ("advertiser_id",)

# The TV categories and the other video media, in matrix column order.
CATEGORIES = ("local_cover_up", "program", "satellite_variable", "national")
VEHICLES = ("vod", "ott", "hulu", "other_tv")
CHANNELS = CATEGORIES + VEHICLES

# Features with both a raw and a log-transformed column in the zero-filled matrix.
FEATURES = (*CHANNELS, "kpi")

# Placement types that never count as national TV.
NAMED_PLACEMENTS = (
    "Satellite",
    "Broadcast - Local",
    "Cable - Local",
    "PI",
    "Streaming",
    "VOD",
    "Cinema",
)

# Days that get an indicator column. Sunday is the baseline.
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday")

# Maps each media measure to its column suffix in a vehicle report.
MEASURE_SUFFIXES = {"cost": "spend", "impressions": "impressions"}

# The metric columns of KPI reports and vehicle reports.
KPI_METRICS = ("sales", "visits", "leads")
VEHICLE_METRICS = tuple(
    f"{name}_{suffix}" for name in VEHICLES for suffix in MEASURE_SUFFIXES.values()
)

# Columns overwritten by a later version of a spot or by a correction to it.
SPOT_COLUMNS = (
    "advertiser_id",
    "airing_date",
    "airing_cost",
    "airing_estimated_value",
    "impressions",
    "local_cover_up",
    "program_analysis",
    "placement_type",
    "ad_length",
)

# Monetary values use decimals, so that totals do not depend on how rows are partitioned.
MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

# Added before taking a logarithm, so that days without spend keep a finite value.
LOG_OFFSET = 0.0001
