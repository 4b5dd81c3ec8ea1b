"""Small input tables that satisfy the key constraints but are otherwise full of edge cases.

All data is synthetic, including the deliberately malformed CSV and JSON text.
"""

import datetime as dt
import math
import random
from decimal import Decimal

from mixprep.vocabulary import NAMED_PLACEMENTS, VEHICLES

START_DATE = dt.date(2024, 3, 1)
NUM_DAYS = 150
TIME_RESOLUTION = dt.timedelta.resolution

PLACEMENTS = [
    *NAMED_PLACEMENTS,
    *["Network", "Satellite"] * 6,
    *[
        None,
        "",
        "NA",
        "satellite",
        "Satélite",
        "Cable-Local",
        "P.I.",
        "VOD ",
        "Kinema",
        "Cable",
    ],
]
NETWORKS = [None, "", "A", "a", "B", "Zed", "É", "～", "\U0001f3ac"]
FLAGS = [0] * 14 + [1] * 4 + [2, -1, None]

CONFIGS = [
    "{}",
    ' {\n\t"dependentVariable" : "Visits"\r}\n',
    '{"dependentVariable": "Leads", "mediaCategoryIndependentVariable": "impressions"}',
    '{"dependentVariable": "Leads", "includeDayOfWeekVariable": false}',
    '{"mediaCategoryIndependentVariable": "impressions", "includeDayOfWeekVariable": 1}',
    '{"mediaCategoryIndependentVariable": ["impressions"], "includeDayOfWeekVariable": "true"}',
    '{"includeDayOfWeekVariable": 1.0}',
    '{"includeDayOfWeekVariable": 10e-1}',
    '{"includeDayOfWeekVariable": 2}',
    '{"includeDayOfWeekVariable": "1"}',
    '{"includeDayOfWeekVariable": null}',
    '{"includeDayOfWeekVariable": {"a": 1, "a": 2}}',
    '{"includeDayOfWeekVariable": [{"a": 1, "a": 2}, 3], "dependentVariable": "Visits"}',
    '{"includeDayOfWeekVariable": false, "includeDayOfWeekVariable": true}',
    '{"dependentVariable": "Revenue", "dependentVariable": "Visits"}',
    '{"dependentVariable": "Visits", "dependentVariable": null}',
    '{"dependent\\u0056ariable": "Visit\\u0073"}',
    '{"DependentVariable": "Leads", "inner": {"dependentVariable": "Leads"}, "seal": 3}',
    '{"dependentVariable": ""}',
    '{"dependentVariable": "sales"}',
    '{"dependentVariable": 7}',
    None,
    "",
    "null",
    "[{}]",
    '"{}"',
    "{} trailing",
    "{}{}",
    "{},{}",
    "{}]",
    "{'dependentVariable': 'Sales'}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    '{"a": "tab\there"}',
    '{"a": 1 /* note */}',
    '{"dependentVariable": "Sales"',
]


def generate_edge_case_tables(seed):
    """Generate all six input tables as lists of dicts."""
    generator = _EdgeCaseTableGenerator(seed)
    airings = generator.airings()
    return {
        "airings": airings,
        "airing_corrections": generator.corrections(airings),
        "kpi": generator.kpi(),
        "vehicles": generator.vehicles(),
        "model_runs": generator.runs(airings),
        "upload_lines": generator.upload_lines(),
    }


class _EdgeCaseTableGenerator:
    """Generates skewed data: advertiser 1 has a third of the airings. See methods for other cases."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability):
        return self.random.random() < probability

    def amount(self, upper_bound):
        return Decimal(self.random.randrange(1, upper_bound * 100)).scaleb(-2)

    def spoiled(self, value, *edge_values):
        return self.pick([None, *edge_values]) if self.chance(0.06) else value

    def arrival(self, day):
        """Return an arrival timestamp: often tied, sometimes at midnight or in New York's DST gap."""
        delay_days = self.pick([1] * 12 + [0, -3, 2, 9, 30, 140])
        time = self.pick(
            [dt.time(0), dt.time(2, 30), dt.time(2, 30, 0, 1), dt.time(23, 59, 59)]
        )
        return dt.datetime.combine(day + dt.timedelta(delay_days), time)

    def spot(self, day):
        return {
            "airing_date": day if self.chance(0.98) else None,
            "airing_cost": (
                Decimal(0) if self.chance(0.25) else self.spoiled(self.amount(500), -7)
            ),
            "airing_estimated_value": self.spoiled(
                self.pick([Decimal(50), self.amount(500)]), 0
            ),
            "impressions": self.spoiled(self.random.randrange(1, 90_000), 0, -5),
            "local_cover_up": self.pick(FLAGS),
            "program_analysis": self.pick(FLAGS),
            "placement_type": self.pick(PLACEMENTS),
            "ad_length": self.spoiled(self.pick([15, 30, 30, 60]), 0, -15),
        }

    def airings(self):
        # Advertiser ID -> (spot count, candidate day offsets from START_DATE).
        schedules = {
            1: (1200, range(10, NUM_DAYS)),
            2: (
                500,
                [
                    offset
                    for offset in range(5, NUM_DAYS)
                    if offset % 30 < 23 or offset == 113
                ],
            ),
            3: (400, range(20, NUM_DAYS)),
            4: (300, range(0, NUM_DAYS)),
            5: (300, range(15, 120)),
            6: (12, range(60, 75)),
            7: (60, range(0, NUM_DAYS, 8)),
            9: (40, range(130, NUM_DAYS + 30)),
            10: (3, [-900, 40, 2000]),
            -11: (400, range(3, NUM_DAYS)),
            2**62: (300, range(3, NUM_DAYS)),
        }
        spots = [
            (advertiser_id, START_DATE + dt.timedelta(self.pick(day_offsets)))
            for advertiser_id, (count, day_offsets) in schedules.items()
            for _ in range(count)
        ]
        self.random.shuffle(spots)
        rows = [
            {
                "airing_id": index - 5,
                "advertiser_id": advertiser_id,
                **self.spot(day),
                "network": self.pick(NETWORKS),
                "daypart": self.pick([None, "", "Prime", "prime", "total", "Daytime"]),
                "program_title": self.pick(
                    [None, "", "Café", "Café", f"Show {index % 90}"]
                ),
                "received_at": self.arrival(day),
            }
            for index, (advertiser_id, day) in enumerate(spots)
        ]
        # Advertiser 12's only airing has a null date.
        rows.append(
            {**rows[0], "airing_id": 90_000, "advertiser_id": 12, "airing_date": None}
        )
        for row in self.random.sample(rows, 120):
            redelivered_at = row["received_at"] + dt.timedelta(self.pick([1, 20, 200]))
            advertiser_id = self.pick([row["advertiser_id"], 4])
            changes = self.spot(row["airing_date"]) if self.chance(0.5) else {}
            rows.append(
                {
                    **row,
                    **changes,
                    "advertiser_id": advertiser_id,
                    "received_at": redelivered_at,
                }
            )
        return rows + self.random.sample(rows, 80) + [rows[1]] * 40

    def corrections(self, airings):
        rows = []
        targets = self.random.choices(self.random.sample(airings, 150), k=400)
        for index, spot in enumerate(targets):
            change_type = self.pick(
                ["upsert"] * 6 + ["cancel", "cancel", "Cancel ", "", None]
            )
            delay = dt.timedelta(
                self.pick([-1, 0, 5, 30, 60]), 0, self.pick([-1, 0, 0, 1])
            )
            rows.append(
                {
                    "correction_id": index,
                    "airing_id": (
                        spot["airing_id"] if self.chance(0.85) else 70_000 + index % 25
                    ),
                    "advertiser_id": self.pick([spot["advertiser_id"], 99]),
                    "change_type": change_type,
                    **(
                        {}
                        if change_type == "cancel"
                        else self.spot(spot["airing_date"])
                    ),
                    "received_at": spot["received_at"] + delay,
                }
            )
        return rows + self.random.sample(rows, 30)

    def reports(self, schedules, id_column, date_column, generate_metrics):
        """Generate daily reports with gaps, redeliveries, restatements and unordered row IDs."""
        rows = []
        for advertiser_id, day_offsets in schedules.items():
            for day_offset in day_offsets:
                day = START_DATE + dt.timedelta(day_offset)
                metrics = generate_metrics(advertiser_id, day_offset)
                for _ in range(self.pick([0] + [1] * 12 + [2, 3])):
                    metrics = (
                        metrics
                        if self.chance(0.5)
                        else generate_metrics(advertiser_id, day_offset)
                    )
                    date_field = {date_column: day if self.chance(0.98) else None}
                    arrival_field = {"received_at": self.arrival(day)}
                    rows.append(
                        {
                            "advertiser_id": advertiser_id,
                            **date_field,
                            **metrics,
                            **arrival_field,
                        }
                    )
        self.random.shuffle(rows)
        return [{id_column: index - 3, **row} for index, row in enumerate(rows)]

    def kpi(self):
        """Generate KPI reports.

        Advertiser 4 has constant sales, 6 has few days, 7 has no reports and 8 has no airings.
        """

        def generate_metrics(advertiser_id, day_offset):
            base_sales = Decimal(
                1000 + 3 * day_offset + 150 * (day_offset % 7)
            ) + self.amount(300)
            sales = (
                Decimal("77.70")
                if advertiser_id == 4
                else self.spoiled(base_sales, 0, -40, 90_000)
            )
            return {
                "sales": sales,
                "visits": self.spoiled(self.random.randrange(500), 0, -1),
                "leads": self.spoiled(
                    self.random.random(), math.nan, math.inf, -0.0, -1e-5
                ),
            }

        schedules = dict.fromkeys(
            [1, 2, 3, 4, 5, 8, 9, 12, -11, 2**62], range(NUM_DAYS)
        )
        schedules |= {
            6: range(55, 70),
            10: [-901, -900, 39, 40, 41, 400, 1999, 2000, 2001],
        }
        return self.reports(schedules, "kpi_row_id", "kpi_date", generate_metrics)

    def vehicles(self):
        """Generate vehicle reports.

        Advertiser 3 has identical OTT and VOD spend, 2 has late refunds and 5 has no reports.
        """

        def generate_metrics(advertiser_id, day_offset):
            metrics = {}
            for name in VEHICLES:
                metrics[f"{name}_spend"] = self.spoiled(
                    self.pick([0, self.amount(90)]), 0, 0, -3
                )
                metrics[f"{name}_impressions"] = self.spoiled(
                    self.random.randrange(9000), 0, -2
                )
            if advertiser_id == 1:
                metrics |= {"hulu_spend": None, "ott_impressions": 0}
            if advertiser_id == 2:
                metrics |= {"ott_spend": 0, "hulu_spend": 0, "other_tv_spend": None}
                metrics |= {"vod_spend": -900} if day_offset > 135 else {}
            if advertiser_id == 3:
                metrics["ott_spend"] = metrics["vod_spend"]
            return metrics

        schedules = dict.fromkeys(
            [1, 2, 3, 4, 6, 7, 8, 9, 12, 13, -11], range(-3, NUM_DAYS + 3)
        )
        return self.reports(
            schedules, "vehicle_row_id", "vehicle_date", generate_metrics
        )

    def runs(self, airings):
        """Generate model runs, many with a ``requested_at`` equal to an airing's ``received_at``."""
        rows = []
        for run_id, config in enumerate(CONFIGS * 3):
            spot = self.pick(airings)
            rows.append(
                {
                    "run_id": run_id,
                    "advertiser_id": self.pick(
                        [spot["advertiser_id"]] * 5 + [7, 8, 404]
                    ),
                    "config_json": config,
                    "requested_at": spot["received_at"]
                    - self.pick([0, 1]) * TIME_RESOLUTION,
                }
            )
        return rows

    def upload_lines(self):
        rows = []
        for upload_id in range(70):
            for file_kind in ("airings", "kpi", "vehicles"):
                if self.chance(0.03):
                    continue
                charset = self.pick(["UTF-8", "ISO-8859-1", "latin1"])
                for line_no, line in enumerate(
                    self.csv_file(file_kind, dirty=upload_id % 3 == 0), 1
                ):
                    line_key = {
                        "upload_id": upload_id,
                        "file_kind": file_kind,
                        "line_no": line_no,
                    }
                    rows.append(
                        {**line_key, "file_charset": charset, "line_bytes": line}
                    )
        self.random.shuffle(rows)
        return rows

    def csv_file(self, file_kind, dirty):
        amounts = ["0", "0.00", "12", "7.5", "310.25", "-4.10", "0012.340", "-0"]
        integers = ["0", "15", "30.0", "-2", "007", "2147483647"]
        flags = ["0"] * 6 + ["1", "1.0", "TRUE", "FALSE", "FALSE", "2"]
        strings = [p for p in PLACEMENTS if p] + [
            'a "b", c',
            " NA",
            '"',
            "x" * 20_000,
            "\udcff\udce2",
        ]
        values_by_column = {
            "airings": {
                "Airing_Date": None,
                "Airing_Cost": amounts,
                "Airing_Estimated_Value": amounts,
                "Impressions": integers,
                "Local_Cover_Up": flags,
                "Program_Analysis": flags,
                "Placement_Type": strings,
                "Ad_Length": integers,
                "Program_Title": strings,
                "airing_cost": strings,
            },
            "kpi": {
                "Date": None,
                "Sales": amounts + ["0.00005"],
                "App_Installs": integers,
                "NA": integers,
            },
            "vehicles": {
                "Date": None,
                **dict.fromkeys(["VOD_Spend", "OTT_Spend", "Other_TV_Spend"], amounts),
                "Hulu_Spend": ["0", "0", "-1", "1"],
                **{
                    f"{name}_Impressions": integers
                    for name in ("VOD", "OTT", "Hulu", "Other_TV")
                },
                "Note": strings,
            },
        }[file_kind]
        column_names = [
            name
            for name in values_by_column
            if not self.chance(0.04 if dirty else 0.005)
        ]
        self.random.shuffle(column_names)
        invalid_values = [
            *[
                "TBD",
                "$1,250.00",
                "1e3",
                "+1",
                ".5",
                "5.",
                " 1",
                "1.234",
                "30.5",
                "true",
                "٣",
            ],
            *[
                "2/30/2024",
                "2024-1/5",
                "0000-01-01",
                "24-01-05",
                "2024-01-05 ",
                "2024",
                "1\r",
            ],
            *["2147483648", "10000000000000000", "9223372036854775808", "9" * 400],
        ]

        def format_field(value):
            unquoted = not ('"' in value or "," in value or self.chance(0.2))
            return value if unquoted else '"' + value.replace('"', '""') + '"'

        def generate_record(day_offset):
            day = START_DATE + dt.timedelta(day_offset)
            dates = [
                f"{day}",
                f"{day:%m/%d/%Y}",
                f"3/{day.day}/2024",
                f"2024/3/{day.day}",
            ]
            values = [
                self.pick(values_by_column[name] or dates) for name in column_names
            ]
            values = [
                self.pick(["", "NA"]) if self.chance(0.05) else value
                for value in values
            ]
            if dirty and self.chance(0.3):
                values[self.random.randrange(len(values))] = self.pick(invalid_values)
            line = ",".join(map(format_field, values + ["ignored twin"]))
            if dirty and self.chance(0.1):
                rest = line.partition(",")[2]
                return self.pick([line + ",", line + ',"open', '"a"b,' + rest, " "])
            return line

        header_names = [
            name.replace("_", self.pick("_ "))
            for name in [*column_names, column_names[0]]
        ]
        day_offsets = self.random.sample(
            range(20), self.pick([0, 16, 18, 18, 19, 20, 20, 20])
        )
        if file_kind == "airings":
            day_offsets = [3 + offset // 2 for offset in day_offsets]
        elif self.chance(0.08):
            day_offsets += day_offsets[:2]
        lines = [generate_record(offset) for offset in day_offsets] + [""] * self.pick(
            [0, 2]
        )
        self.random.shuffle(lines)
        header = self.pick(["", "﻿"]) + ",".join(map(format_field, header_names))
        return [line.encode("utf-8", "surrogateescape") for line in [header, *lines]]
