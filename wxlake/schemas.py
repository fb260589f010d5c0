"""Schemas, layouts and fixed value lists of the observation and station data."""

from pyspark.sql import types as T

# The eight positional fields of a yearly observation file, in file order.
OBSERVATION_FIELDS = [
    "station_id",
    "date_str",
    "element",
    "value",
    "m_flag",
    "q_flag",
    "s_flag",
    "obs_time",
]

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType(), True),
        T.StructField("date_str", T.StringType(), True),
        T.StructField("element", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("m_flag", T.StringType(), True),
        T.StructField("q_flag", T.StringType(), True),
        T.StructField("s_flag", T.StringType(), True),
        T.StructField("obs_time", T.StringType(), True),
    ]
)

# Column names used by earlier loads of the same data, mapped to the names used here.
LEGACY_NAMES = {
    "StationId": "station_id",
    "DateStr": "date_str",
    "Element": "element",
    "Value": "value",
    "M-Flag": "m_flag",
    "Q-Flag": "q_flag",
    "S-Flag": "s_flag",
    "Obs-Time": "obs_time",
    "M_Flag": "m_flag",
    "Q_Flag": "q_flag",
    "S_Flag": "s_flag",
    "Obs_Time": "obs_time",
    "countryCode": "country_code",
    "stationId": "station_id",
    "long": "lon",
    "hcnCrn": "hcn_crn",
    "wmoId": "wmo_id",
}

# Observation rows as kept in the lake and in the readings feed.
READING_FIELDS = OBSERVATION_FIELDS + ["file_year", "published_at"]

# Header line of the yearly observation files.
HEADER_LINE = "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME"

# Fixed-width station file: (field, first character position counted from 1, length).
STATION_LAYOUT = [
    ("station_id", 1, 11),
    ("country_code", 1, 2),
    ("lat", 13, 8),
    ("lon", 22, 9),
    ("elevation", 32, 6),
    ("state", 39, 2),
    ("name", 42, 30),
    ("gsn", 73, 3),
    ("hcn_crn", 77, 3),
    ("wmo_id", 81, 5),
]

STATION_FIELDS = [name for name, _, _ in STATION_LAYOUT]

STATION_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), False) for name in STATION_FIELDS]
)

# Element codes accepted by validation, as they are written in the feed.
KNOWN_ELEMENTS = [
    "PRCP", "TMAX", "TMIN", "TAVG", "SNOW", "SNWD", "TOBS", "AWND", "WSF2",
    "WDF2", "WT01", "WT03", "WT16", "EVAP", "MDPR", "DAPR", "PGTM", "SN32", "SX32",
]

# Sentinel the feed writes for a missing reading.
MISSING_VALUE = -9999.0

# Compass sectors of 45 degrees, starting at north and turning clockwise.
COMPASS_SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0
