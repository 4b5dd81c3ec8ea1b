"""Settings for building a regression matrix."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from mixprep.vocabulary import ADVERTISER_KEY, MEASURE_SUFFIXES, VEHICLES

PRESETS = ("dense", "sparse")


@dataclass(frozen=True)
class MatrixSettings:
    """Matrix configuration. Invalid values raise ``ValueError`` before any Spark job runs.

    Attributes:
        kpi: The outcome column to model.
        measure: ``"cost"`` or ``"impressions"``.
        day_of_week: Whether to add indicators for Monday to Saturday.
        preset: ``"dense"`` fills missing values with 0, numbers the days and takes offset logs.
            ``"sparse"`` keeps missing values, takes zero-guarded logs and treats a flag as set
            only if it is exactly 1.
        by: The key columns that identify a series. If empty, all rows form one series.
        keep_lead_in: Whether a dense matrix keeps days before the first airing on which both the
            KPI and the vehicles were reported.
        active_vehicles: The vehicles to use for every series. By default, each series uses those
            whose values sum to more than 0.
    """

    kpi: str
    measure: str = "cost"
    day_of_week: bool = True
    preset: str = "dense"
    by: Sequence[str] = ADVERTISER_KEY
    keep_lead_in: bool = True
    active_vehicles: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if not self.kpi:
            raise ValueError("The KPI name must not be empty")
        require_choice("measure", self.measure, MEASURE_SUFFIXES)
        require_choice("preset", self.preset, PRESETS)
        for vehicle in self.active_vehicles or ():
            require_choice("vehicle", vehicle, VEHICLES)
        # Convert lists to tuples so that settings stay hashable.
        object.__setattr__(self, "by", tuple(self.by))
        if self.active_vehicles is not None:
            object.__setattr__(self, "active_vehicles", tuple(self.active_vehicles))

    @property
    def dense(self) -> bool:
        return self.preset == "dense"

    @property
    def first_row_index(self) -> int:
        """The index of the first row in a matrix file."""
        return 1 if self.dense else 0

    def vehicle_column(self, vehicle: str) -> str:
        """Return the vehicle report column name for ``vehicle`` and the configured measure."""
        return f"{vehicle}_{MEASURE_SUFFIXES[self.measure]}"


def require_choice(label: str, value: str, choices: Collection[str]) -> None:
    """Raise a ``ValueError`` listing the valid options if ``value`` is not in ``choices``."""
    if value not in choices:
        raise ValueError(f"Unknown {label} {value!r}; choose from {', '.join(choices)}")
