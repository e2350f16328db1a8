"""Small hand-built record tables for the tests. Every row is made up for the tests."""

from __future__ import annotations

import datetime as dt

from carewise.sources.panel import CARE_RECORDS_SCHEMA, CONDITION_FLAGS

RECEIVED = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)

# The edge-case panel: id, FY, EVERADPT, DISREASN, Entered, exit kind, DOB, SEX, RaceEthn, EmotDist.
EDGE_ROWS = [
    ("TX01", 2012, 1, 0, 1, "open", "2005-06-15", 2, 1, 0),
    ("TX01", 2013, 1, 1, 0, "plain", "2005-06-15", 2, 1, 0),
    ("TX02", 2012, 1, 0, 1, "open", "2005-06-15", 1, 1, 0),
    ("TX02", 2013, 3, 0, 0, "open", "2005-06-15", 1, 1, 0),
    ("TX03", 2012, None, 0, 1, "open", "2005-06-15", 1, 1, 0),
    ("TX04", 2012, 1, None, 1, "open", "2005-06-15", 1, 1, 0),
    ("TX05", 2009, 1, 3, 0, "full", "2007-06-15", 2, 1, 0),
    ("TX06", 2008, 2, 3, 0, "full", "2003-06-15", 1, 2, 1),
    ("TX06", 2011, 1, 1, 1, "plain", "2003-06-15", 1, 2, 1),
    ("TX06", 2015, 1, 0, 1, "open", "2003-06-15", 1, 2, 1),
    ("KS07", 2008, 2, 3, 0, "full", "2001-06-15", 2, 7, 0),
    ("KS07", 2009, 1, 0, 1, "open", "2001-06-15", 2, 7, 1),
    ("KS07", 2010, 1, 3, 0, "full", "2001-06-15", 2, 7, 1),
    ("KS08", 2009, 2, 3, 0, "full", "1998-06-15", 1, 4, 0),
    ("KS08", 2010, 2, 0, 0, "open", "1998-06-15", 1, 4, 0),
    ("KS09", 2010, 2, 3, 0, "plain", "2004-06-15", 2, None, None),
    ("KS09", 2012, 1, 0, 1, "open", "2004-06-15", 2, None, 1),
    ("CA10", 2008, 2, 3, 0, "full", "2002-06-15", 1, 1, 1),
    ("CA10", 2010, 1, 0, 1, "open", "2002-06-15", 1, 1, 1),
    ("AZ11", 2010, 2, 3, 0, "full", "", 2, 1, 0),
    ("AZ12", 2010, 2, 3, 0, "full", "1991-06-15", None, 99, 0),
    ("TX13", 2009, 2, 3, 0, "full", "2006-06-15", 1, 1, 0),
    ("TX13", 2009, 2, 3, 0, "full", "2006-06-15", 1, 1, 1),
    ("TX14", 2014, 1, 0, 1, "open", "2005-06-15", 2, 1, 0),
]


def record(stfcid, fy, everadpt, disreasn, entered, exit_kind, dob, sex, race, emot, *, st=None,
           source_file="extracts/test.dat", received_at=RECEIVED, totalrem=1):
    """A full care record; codes not under test get fixed ordinary values."""
    exited = 0 if exit_kind == "open" else 1
    in_at_end = 1 if exit_kind == "open" else 0
    exit_date = "" if exit_kind == "open" else f"{fy}-06-30"
    rights_end = f"{fy}-01-15" if exit_kind == "full" else ""
    values = {
        "StFCID": stfcid, "FY": fy, "St": st or stfcid[:2], "DOB": dob, "SEX": sex, "RaceEthn": race,
        "EVERADPT": everadpt, "CLINDIS": 2, "MANREM": 1, "EmotDist": emot,
        **{flag: 0 for flag in CONDITION_FLAGS},
        "CURPLSET": 1, "TOTALREM": totalrem, "DISREASN": disreasn, "Entered": entered, "Exited": exited,
        "InAtEnd": in_at_end, "DoDFCDt": exit_date, "TPRDate": rights_end, "source_file": source_file,
        "received_at": received_at,
    }
    return tuple(values[f.name] for f in CARE_RECORDS_SCHEMA.fields)


def edge_panel(spark):
    return spark.createDataFrame([record(*r) for r in EDGE_ROWS], CARE_RECORDS_SCHEMA)


def write_panel(df, folder: str) -> str:
    """Store a record table as ``<folder>/care_records.parquet`` like the real tables."""
    path = f"{folder}/care_records.parquet"
    df.coalesce(1).write.parquet(path)
    return path
