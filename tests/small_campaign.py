"""Synthetic one-week ad campaign, small enough to verify by hand. 2021-01-01 is a Friday."""

from mixprep.sources.upload_folders import FILE_NAMES

AIRINGS_CSV = """\
Airing_Date,Airing_Cost,Airing_Estimated_Value,Impressions,Local_Cover_Up,Program_Analysis,\
Placement_Type,Ad_Length
2021-01-02,100,999,1000,0,0,Network,30
2021-01-02,0,50,500,0,0,Network,15
2021-01-03,20,0,200,1,1,Network,30
2021-01-03,30,0,300,1,0,Satellite,30
2021-01-04,40,0,400,0,1,Satellite,60
2021-01-04,1,0,10,0,0,Network,15
2021-01-05,7,0,70,0,0,Broadcast - Local,30
2021-01-05,7,0,70,0,0,Cable - Local,30
2021-01-05,7,0,70,0,0,PI,30
2021-01-05,7,0,70,0,0,Streaming,30
2021-01-05,7,0,70,0,0,VOD,30
2021-01-05,7,0,70,0,0,Cinema,30
2021-01-06,0,0,60,0,0,Network,30
2021-01-07,80,0,800,0,0,Network,30
"""

KPI_CSV = """\
Date,Sales,Visits
2020-12-31,5,50
2021-01-01,10,100
2021-01-02,20,200
2021-01-03,30,300
2021-01-04,40,400
2021-01-05,0,500
2021-01-06,,600
2021-01-08,80,800
"""

VEHICLES_CSV = """\
Date,VOD_Spend,VOD_Impressions,OTT_Spend,OTT_Impressions,Hulu_Spend,Hulu_Impressions,\
Other_TV_Spend,Other_TV_Impressions
2021-01-01,3,30,0,0,0,0,0,0
2021-01-03,4,40,0,25,5,0,0,0
2021-01-04,0,0,0,0,-5,0,0,0
2021-01-09,0,0,0,0,0,0,9,0
"""

UPLOAD_FILES = {"airings": AIRINGS_CSV, "kpi": KPI_CSV, "vehicles": VEHICLES_CSV}

# Expected matrix files for cost and sales, excluding the trailing log columns.
EXPECTED_DENSE_CSV = """\
,Date,dayNumIncrement,Monday,Tuesday,Wednesday,Thursday,Friday,Saturday,Local_Cover_Up_Raw,\
Program_Raw,Satellite_Variable_Raw,National_Raw,VOD_Raw,Other_TV_Raw,KPI_Raw
1,2021-01-01,0,0,0,0,0,0,0,0.00,0.00,0.00,0.00,3.00,0.00,10.0
2,2021-01-02,1,0,0,0,0,0,1,0.00,0.00,0.00,150.00,0.00,0.00,20.0
3,2021-01-03,2,0,0,0,0,0,0,50.00,20.00,30.00,0.00,4.00,0.00,30.0
4,2021-01-04,3,1,0,0,0,0,0,0.00,40.00,0.00,1.00,0.00,0.00,40.0
5,2021-01-05,4,0,1,0,0,0,0,0.00,0.00,0.00,0.00,0.00,0.00,0.0
6,2021-01-06,5,0,0,1,0,0,0,0.00,0.00,0.00,0.00,0.00,0.00,0.0
7,2021-01-08,6,0,0,0,0,1,0,0.00,0.00,0.00,0.00,0.00,0.00,80.0
"""

EXPECTED_SPARSE_CSV = """\
,Monday,Tuesday,Wednesday,Thursday,Friday,Saturday,Date,Local_Cover_Up_Raw,Program_Raw,\
Satellite_Variable_Raw,National_Raw,VOD_Spend,Other_TV_Spend,KPI_Raw
0,0,0,0,0,0,1,2021-01-02,,,,150.00,,,20.0
1,0,0,0,0,0,0,2021-01-03,50.00,20.00,30.00,,4.00,0.00,30.0
2,1,0,0,0,0,0,2021-01-04,,40.00,,1.00,0.00,0.00,40.0
3,0,1,0,0,0,0,2021-01-05,,,,,,,0.0
4,0,0,1,0,0,0,2021-01-06,,,,0.00,,,
5,0,0,0,0,1,0,2021-01-08,,,,,,,80.0
"""


def write_upload(folder, naming=0, **overrides):
    """Write the three upload files using the file naming convention at index ``naming``.

    ``overrides`` maps a file kind to replacement text or bytes, or to None to omit the file.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for kind, content in (UPLOAD_FILES | overrides).items():
        if content is not None:
            data = content.encode() if isinstance(content, str) else content
            (folder / FILE_NAMES[kind][naming]).write_bytes(data)


def strip_log_columns(path):
    """Return the contents of a matrix file without its trailing log columns."""
    lines = path.read_text().splitlines()
    return "".join(line.rsplit(",", lines[0].count("_Log"))[0] + "\n" for line in lines)
