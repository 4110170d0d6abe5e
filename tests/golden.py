"""A hand-written twelve-line export covering every defect, with its expected results.

The rows are made up for the tests: they mimic an ERP export with mixed date formats,
label noise, blank regions, an impossible date and duplicate scans.
"""

from __future__ import annotations

import datetime as dt

from parcelpulse.schema import BUSINESS_COLUMNS, RAW_SCHEMA

GOLDEN_CSV = """\
1,101,West,Carrier A,10/01/2025,2025-10-03,03-Oct-2025,Delivered,,Y,120
2,102,WEST,carrier a,2025-10-03,06-Oct-2025,10/05/2025,delivered,,N,80
3,103,  West  ,Carrier A,04-Oct-2025,10/06/2025,2025-10-09,DELIVERED - LATE,,Y,300
4,104,west,Carrier A,2025-10-06,2025-10-09,,Failed - Carrier Delay,CARRIER_DELAY,,45
5,105,MID-ATLANTIC,Carrier B,10/06/2025,10/10/2025,,failed - wrong address,ADDR_ERR,,610
6,106,mid-atlantic,CARRIER B,2025-10-07,12-Oct-2025,,  Failed - Carrier Delay  ,CARRIER_DELAY,,15
7,107,,Carrier B,2025-10-08,2025-10-11,2025-10-11,Delivered,,Y,200
8,108,,Carrier C,29-Dec-2025,01/02/2026,2026-01-01,Delivered,,Y,95
9,109,Pacific Northwest,Carrier C,02/30/2025,2025-10-15,,Failed - Customer Unavailable,CUST_UNAVAIL,,50
10,110,pacific  northwest,Carrier D,2025-10-13,2025-10-16,,Delivered,,Y,70
1,101,west,CARRIER A,2025-10-01,10/03/2025,2025-10-03,Delivered,,Y,120
7,107,Mid-Atlantic,Carrier B,08-Oct-2025,10/11/2025,11-Oct-2025,Delivered,,Y,200
"""

EXTRACTED = dt.datetime(2025, 10, 20, 6, 0, tzinfo=dt.timezone.utc)


def golden_rows() -> list[tuple]:
    """The export lines with their source position; the last two lines are re-scans
    from a later file."""
    rows = []
    for i, line in enumerate(GOLDEN_CSV.strip("\n").split("\n")):
        fields = [f if f != "" else None for f in line.split(",")]
        later = i >= 10
        source = "export/plant_1/deliveries_20251021.csv" if later else "export/plant_1/deliveries_20251020.csv"
        extracted = EXTRACTED + dt.timedelta(days=1 if later else 0)
        rows.append((*fields, source, (i - 10 if later else i) + 2, extracted))
    return rows


def golden_raw(spark):
    return spark.createDataFrame(golden_rows(), RAW_SCHEMA)


def line_dicts():
    return [dict(zip(BUSINESS_COLUMNS, r[:11])) for r in golden_rows()]
