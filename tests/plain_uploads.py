"""Pure-Python reference for parsing and transforming uploads, used to verify the Spark jobs."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from mixprep.vocabulary import CATEGORIES, NAMED_PLACEMENTS, WEEKDAYS

VEHICLE_HEADERS = {"vod": "VOD", "ott": "OTT", "hulu": "Hulu", "other_tv": "Other_TV"}
REQUIRED_COLUMNS = {
    "airings": [
        "Airing_Date",
        "Airing_Cost",
        "Airing_Estimated_Value",
        "Local_Cover_Up",
        "Program_Analysis",
        "Placement_Type",
    ],
    "kpi": ["Date", "Sales"],
    "vehicles": ["Date", "VOD_Spend", "OTT_Spend", "Hulu_Spend", "Other_TV_Spend"],
}


class ParsedFile(NamedTuple):
    """A parsed CSV file.

    ``records`` maps each line number, in order, to its values by column name, or to None if the
    record is malformed.
    """

    kind: str
    headings: list
    records: dict

    def dated(self):
        date_column = REQUIRED_COLUMNS[self.kind][0]
        valid_records = (
            (line_no, values) for line_no, values in self.records.items() if values
        )
        return [
            (line_no, values[date_column], values)
            for line_no, values in valid_records
            if values.get(date_column)
        ]


def split(line):
    """Split a CSV line into unquoted fields. Raise ``ValueError`` on malformed quoting."""
    fields, state = [[]], "start"
    for character in line:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1].append(character)
        elif character == ",":
            fields.append([])
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += ['"'] * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            raise ValueError(line)
        else:
            fields[-1].append(character)
            state = "plain"
    if state == "quoted":
        raise ValueError(line)
    return ["".join(field) for field in fields]


def as_date(text):
    for date_format in ("Y-m-d", "Y/m/d", "m/d/Y"):
        pattern = re.sub("[md]", r"(?P<\g<0>>[0-9]{1,2})", date_format).replace(
            "Y", "(?P<Y>[0-9]{4})"
        )
        if match := re.fullmatch(pattern, text):
            return dt.date(int(match["Y"]), int(match["m"]), int(match["d"]))
    raise ValueError(text)


def as_fraction(text):
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        raise ValueError(text)
    return Fraction(text)


def as_whole(text, bits):
    number = as_fraction(text)
    if number.denominator != 1 or not -(2 ** (bits - 1)) <= number < 2 ** (bits - 1):
        raise ValueError(text)
    return int(number)


def as_money(text):
    cents = as_fraction(text) * 100
    if cents.denominator != 1 or abs(cents) >= 10**18:
        raise ValueError(text)
    return Decimal(int(cents)).scaleb(-2)


def as_flag(text):
    return (
        ["FALSE", "TRUE"].index(text)
        if text in ("FALSE", "TRUE")
        else as_whole(text, 32)
    )


def as_double(text):
    as_fraction(text)
    if math.isinf(float(text)):
        raise ValueError(text)
    return float(text)


PARSERS = {
    "airings": {
        "Airing_Date": as_date,
        "Airing_Cost": as_money,
        "Airing_Estimated_Value": as_money,
        "Impressions": partial(as_whole, bits=64),
        "Local_Cover_Up": as_flag,
        "Program_Analysis": as_flag,
        "Placement_Type": str,
        "Ad_Length": partial(as_whole, bits=32),
        "Program_Title": str,
    },
    "kpi": {"Date": as_date},
    "vehicles": {
        "Date": as_date,
        **{f"{name}_Spend": as_money for name in VEHICLE_HEADERS.values()},
        **{
            f"{name}_Impressions": partial(as_whole, bits=64)
            for name in VEHICLE_HEADERS.values()
        },
    },
}


def parse_uploads(lines):
    """Parse raw lines into a nested dict of ``ParsedFile``, keyed by upload id and file kind."""
    lines_by_file = defaultdict(list)
    for line in sorted(lines, key=lambda line: line["line_no"]):
        lines_by_file[line["upload_id"], line["file_kind"]].append(line)
    uploads = defaultdict(dict)
    for (upload_id, kind), (header, *data_lines) in lines_by_file.items():
        raw_names = split(
            _text(header, header["line_bytes"].removeprefix(b"\xef\xbb\xbf"))
        )
        columns = [name.replace(" ", "_") for name in raw_names]
        records = {
            line["line_no"]: _parse_record(
                kind, columns, _text(line, line["line_bytes"])
            )
            for line in data_lines
            if line["line_bytes"]
        }
        uploads[upload_id][kind] = ParsedFile(kind, columns, records)
    return uploads


def _text(line, content):
    return content.decode(
        "latin-1" if line["file_charset"] == "ISO-8859-1" else "utf-8", "replace"
    )


def _parse_record(kind, columns, line):
    values = {}
    try:
        for name, text in zip(columns, split(line), strict=True):
            parse = PARSERS[kind].get(name, as_double if kind == "kpi" else None)
            if parse and name not in values:
                values[name] = None if text in ("", "NA") else parse(text)
    except ValueError:
        return None
    return values


def validate_file(files, kind):
    """Return the validation result for an upload's file of the given kind."""
    file = files.get(kind, ParsedFile(kind, [], {}))
    bad_lines = [line_no for line_no, values in file.records.items() if values is None]
    date_counts = Counter(date for _, date, _ in file.dated())
    duplicate_dates = [
        date for date, count in date_counts.items() if count > 1 and kind != "airings"
    ]
    missing_columns = [
        name for name in REQUIRED_COLUMNS[kind] if name not in file.headings
    ]
    return {
        "file_kind": kind,
        "present": kind in files,
        "missing_columns": ",".join(missing_columns),
        "record_count": len(file.records),
        "bad_count": len(bad_lines),
        "undated_count": len(file.records) - len(bad_lines) - date_counts.total(),
        "first_bad_line": min(bad_lines, default=None),
        "first_repeated_date": min(duplicate_dates, default=None),
        "valid": not (missing_columns or bad_lines or duplicate_dates),
    }


def group_costs_by_date_and_category(airings, strict):
    """Return the effective costs of a file's airings as lists keyed by (date, category)."""
    costs = defaultdict(list)
    for _, date, values in airings.dated():
        local_flag = values["Local_Cover_Up"]
        program_flag = values["Program_Analysis"]
        placement = values["Placement_Type"]
        conditions = [
            local_flag == 1 if strict else local_flag not in (0, None),
            program_flag == 1 if strict else program_flag not in (0, None),
            placement == "Satellite" and program_flag == 0,
            local_flag == program_flag == 0 and placement not in NAMED_PLACEMENTS,
        ]
        cost = values[
            "Airing_Estimated_Value" if values["Airing_Cost"] == 0 else "Airing_Cost"
        ]
        for category, is_match in zip(CATEGORIES, conditions):
            if is_match:
                costs[date, category].append(cost or Decimal("0.00"))
    return costs


def build_matrix_rows(files, dense):
    """Build the matrix rows for one upload, or return an empty list if it is rejected."""
    if not all(validate_file(files, kind)["valid"] for kind in REQUIRED_COLUMNS):
        return []
    airing_dates = [date for _, date, _ in files["airings"].dated()]
    sales = {date: values["Sales"] for _, date, values in files["kpi"].dated()}
    vehicle_records = {date: values for _, date, values in files["vehicles"].dated()}
    if not airing_dates or not (dense or airing_dates[0] in sales):
        return []
    tv_spend = {
        key: sum(costs)
        for key, costs in group_costs_by_date_and_category(
            files["airings"], not dense
        ).items()
    }
    spend = {
        vehicle: {
            date: values[f"{name}_Spend"] for date, values in vehicle_records.items()
        }
        for vehicle, name in VEHICLE_HEADERS.items()
    }
    active_vehicles = [
        name for name in spend if sum(value or 0 for value in spend[name].values()) > 0
    ]

    if dense:
        date_spine = sorted(date for date in sales if date >= min(airing_dates))
        dates = sorted(
            date
            for date in sales
            if date in date_spine or (active_vehicles and date in vehicle_records)
        )
    else:
        dates = date_spine = list(sales)[list(sales).index(airing_dates[0]) :]
    rows = []
    for index, date in enumerate(dates, int(dense)):
        row = {"row_index": index, "date": date}
        row |= {
            day: int(date in date_spine and date.weekday() == n)
            for n, day in enumerate(WEEKDAYS)
        }
        raw = {name: tv_spend.get((date, name)) for name in CATEGORIES}
        if dense:
            row["day_num_increment"] = (
                date_spine.index(date) + 1 if date in date_spine else 0
            )
            raw |= {name: spend[name].get(date) for name in active_vehicles}
            raw = dict.fromkeys(spend) | {
                name: raw[name] or Decimal("0.00") for name in raw
            }
            raw["kpi"] = sales[date] or 0.0
        else:
            row |= {
                f"{v}_spend": spend[v].get(date) if v in active_vehicles else None
                for v in spend
            }
            raw["kpi"] = sales[date]
        for name, value in raw.items():
            row[f"{name}_raw"] = value
            if value is None or value < 0:
                row[f"{name}_log"] = None
            else:
                row[f"{name}_log"] = math.log(
                    float(value) + 0.0001 if dense else value or 1
                )
        rows.append(row)
    return rows
