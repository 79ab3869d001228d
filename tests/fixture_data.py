"""A small hand-made city: six activity cells, six grid cells, nine sensors.

All values are invented for the tests. Cells sit in one row of the grid at
columns c = 0, 1, 4, 10, 20 and 30 (cell ids 1, 2, 3, 4, 6, 7); each spans
1/512 degree of latitude and 1/256 degree of longitude, and rings run
NE, SE, SW, NW, NE. Sensors sit a quarter cell north of the row's southern
edge at longitude 9 + c/256.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from gridpulse.sources.schemas import ACTIVITY, GRID, LEGEND, READINGS

MIDNIGHT = 1383264000000  # 2013-11-01 00:00 UTC, epoch ms


def at(hh: int, mm: int = 0) -> int:
    return MIDNIGHT + hh * 3_600_000 + mm * 60_000


# square_id, time, sms_in, sms_out, call_in, call_out, internet
ACTIVITY_ROWS = [
    (1, at(3), 1, None, None, None, 1),
    (1, at(9), 1, 2, 3, 4, None),
    (1, at(20), None, None, None, None, 100),
    (2, at(3), 8, 8, 8, 8, 8),
    (2, at(12), 10, 10, 10, 10, 10),
    (2, at(17), 4, None, None, None, None),
    (3, at(12), 1, None, None, None, None),
    (3, at(12, 10), None, 1, None, None, None),
    (4, at(12), None, None, None, None, 30),
    (4, at(12, 10), None, None, None, None, None),
    (5, at(3), 6, None, None, None, None),
    (6, at(22), 8, None, None, None, None),
]

CELL_COLUMNS = {1: 0, 2: 1, 3: 4, 4: 10, 6: 20, 7: 30}

SOUTH = 45.25
NORTH = 45.25 + 1 / 512

# sensor_id, column c, type, unit, readings
SENSORS = [
    (0, 0.75, "NO2", "mg/m3", [7.0]),
    (10, 0.75, "NO2", "mg/m3", [2.0, 4.0, None]),
    (11, 2.75, "CO", "g/m", [0.5]),
    (12, 10.25, "PM10", "ug/m3", [30.0]),
    (13, 0.75, "Ozone", "ppb", [9.0]),
    (14, 0.75, None, "ppb", [9.0]),
    (15, 5.25, "NO2", "ppb", [50.0]),
    (16, 0.75, "Ozono", "ppb", [9.0]),
    (17, 0.75, "NO2", "ppb", []),
]


def ring(c: float) -> list:
    w, e = 9 + c / 256, 9 + (c + 1) / 256
    return [[e, NORTH], [e, SOUTH], [w, SOUTH], [w, NORTH], [e, NORTH]]


def frames(spark: SparkSession) -> dict:
    activity = spark.createDataFrame(
        [
            (sid, t, 39, *[None if v is None else float(v) for v in ms], "sms-call-internet-2013-11-01.txt")
            for sid, t, *ms in ACTIVITY_ROWS
        ],
        ACTIVITY,
    )
    features = [
        ("Feature", (cid,), ("Polygon", [ring(c)])) for cid, c in CELL_COLUMNS.items()
    ]
    grid = spark.createDataFrame([("grid-0.geojson", "FeatureCollection", None, features)], GRID)
    legend = spark.createDataFrame(
        [
            (sid, f"Street {sid}", SOUTH + 0.25 / 512, 9 + c / 256, typ, uom, "yyyy/MM/dd HH:mm")
            for sid, c, typ, uom, _ in SENSORS
        ],
        LEGEND,
    )
    readings = [
        (sid, "2013/11/01 10:00", v, "readings-2013-11-01.csv") for sid, _, _, _, vals in SENSORS for v in vals
    ]
    readings.append((99, "2013/11/01 10:00", 1.0, "readings-2013-11-01.csv"))
    readings = spark.createDataFrame(readings, READINGS)
    return {"activity": activity, "grid": grid, "legend": legend, "readings": readings}


def write_tables(spark: SparkSession, folder: str) -> str:
    for name, df in frames(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
