"""Table schemas, column orders and key column lists.

The landing schemas describe files as a timing download delivers them:
counters and positions arrive as doubles. The raw schemas fix the types that
the merges store. Column names of the raw and model tables are the public
names used by downstream reports, so they are kept as they are.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

D = DoubleType()
L = LongType()
S = StringType()
B = BooleanType()
TS = TimestampType()


def struct(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Lap file columns as landed, in landing order. year and event_id come from
# the landing folder when the files are laid out as year=Y/event_id=N.
LANDED_LAP_FIELDS: list[tuple[str, object]] = [
    ("year", L), ("event_id", L),
    ("Time", D), ("Driver", S), ("DriverNumber", S), ("LapTime", D),
    ("LapNumber", D), ("Stint", D), ("PitOutTime", D), ("PitInTime", D),
    ("Sector1Time", D), ("Sector2Time", D), ("Sector3Time", D),
    ("Sector1SessionTime", D), ("Sector2SessionTime", D), ("Sector3SessionTime", D),
    ("SpeedI1", D), ("SpeedI2", D), ("SpeedFL", D), ("SpeedST", D),
    ("IsPersonalBest", B), ("Compound", S), ("TyreLife", D), ("FreshTyre", B),
    ("Team", S), ("LapStartTime", D), ("LapStartDate", S), ("TrackStatus", S),
    ("Position", D), ("Deleted", B), ("DeletedReason", S),
    ("FastF1Generated", B), ("IsAccurate", B), ("landed_at", TS),
]
LANDED_LAP_SCHEMA = struct(LANDED_LAP_FIELDS)

# Counters that land as doubles and are stored as whole numbers.
LAP_COUNTERS = ["LapNumber", "Stint", "TyreLife", "Position"]

# Columns of a conformed lap file: landing columns without LapStartDate,
# counters as long.
CONFORMED_LAP_FIELDS: list[tuple[str, object]] = [
    (n, L if n in LAP_COUNTERS else t)
    for n, t in LANDED_LAP_FIELDS
    if n != "LapStartDate"
]

# The raw lap table: id first, then the conformed columns, landed_at stored as
# loaded_at.
RAW_LAP_FIELDS: list[tuple[str, object]] = (
    [("lap_id", L)]
    + [(n, t) for n, t in CONFORMED_LAP_FIELDS if n != "landed_at"]
    + [("loaded_at", TS)]
)
RAW_LAP_SCHEMA = struct(RAW_LAP_FIELDS)
RAW_LAP_COLUMNS = [n for n, _ in RAW_LAP_FIELDS]

LANDED_RESULT_FIELDS: list[tuple[str, object]] = [
    ("DriverNumber", S), ("BroadcastName", S), ("Abbreviation", S), ("DriverId", S),
    ("TeamName", S), ("TeamColor", S), ("TeamId", S), ("FirstName", S),
    ("LastName", S), ("FullName", S), ("HeadshotUrl", S), ("CountryCode", S),
    ("Position", D), ("ClassifiedPosition", S), ("GridPosition", D),
    ("Q1", D), ("Q2", D), ("Q3", D), ("Time", D), ("Status", S), ("Points", D),
    ("Laps", D), ("event_name", S), ("year", L), ("event_id", L), ("landed_at", TS),
]
LANDED_RESULT_SCHEMA = struct(LANDED_RESULT_FIELDS)

RESULT_COUNTERS = ["Position", "GridPosition", "Laps"]

# Conformed result file columns, in the order of the raw table.
CONFORMED_RESULT_ORDER = [
    "year", "event_id", "event_name", "DriverNumber", "BroadcastName",
    "Abbreviation", "DriverId", "TeamName", "TeamColor", "TeamId", "FirstName",
    "LastName", "FullName", "HeadshotUrl", "CountryCode", "Position",
    "ClassifiedPosition", "GridPosition", "Q1", "Q2", "Q3", "Time", "Status",
    "Points", "Laps", "landed_at",
]
_landed_result_types = dict(LANDED_RESULT_FIELDS)
CONFORMED_RESULT_FIELDS: list[tuple[str, object]] = [
    (n, L if n in RESULT_COUNTERS else _landed_result_types[n])
    for n in CONFORMED_RESULT_ORDER
]

RAW_RESULT_FIELDS: list[tuple[str, object]] = (
    [("result_id", L)]
    + [(n, t) for n, t in CONFORMED_RESULT_FIELDS if n != "landed_at"]
    + [("loaded_at", TS)]
)
RAW_RESULT_SCHEMA = struct(RAW_RESULT_FIELDS)
RAW_RESULT_COLUMNS = [n for n, _ in RAW_RESULT_FIELDS]

# Staged lap columns: (staged name, raw column), in staged order.
STAGED_LAP_COLUMNS: list[tuple[str, str]] = [
    ("lap_id", "lap_id"),
    ("year", "year"),
    ("event_id_within_year", "event_id"),
    ("driver_code", "Driver"),
    ("driver_number", "DriverNumber"),
    ("team_name", "Team"),
    ("total_session_time_seconds", "Time"),
    ("lap_time_seconds", "LapTime"),
    ("lap_start_time_seconds", "LapStartTime"),
    ("lap_number", "LapNumber"),
    ("lap_end_position", "Position"),
    ("stint_nr", "Stint"),
    ("pit_out_time_seconds", "PitOutTime"),
    ("pit_in_time_seconds", "PitInTime"),
    ("sector_1_time_seconds", "Sector1Time"),
    ("sector_2_time_seconds", "Sector2Time"),
    ("sector_3_time_seconds", "Sector3Time"),
    ("time_of_setting_sector_1_time_seconds", "Sector1SessionTime"),
    ("time_of_setting_sector_2_time_seconds", "Sector2SessionTime"),
    ("time_of_setting_sector_3_time_seconds", "Sector3SessionTime"),
    ("trap_sector_1_speed", "SpeedI1"),
    ("trap_sector_2_speed", "SpeedI2"),
    ("trap_finish_line_speed", "SpeedFL"),
    ("trap_high_speed_zone_speed", "SpeedST"),
    ("is_personal_best", "IsPersonalBest"),
    ("compound", "Compound"),
    ("tyre_life_in_laps", "TyreLife"),
    ("is_fresh_tyre", "FreshTyre"),
    ("track_status_concat", "TrackStatus"),
    ("is_fastf1_generated", "FastF1Generated"),
    ("is_accurate", "IsAccurate"),
    ("loaded_at", "loaded_at"),
]

STAGED_RESULT_COLUMNS: list[tuple[str, str]] = [
    ("result_id", "result_id"),
    ("year", "year"),
    ("event_id_within_year", "event_id"),
    ("driver_number", "DriverNumber"),
    ("event_name", "event_name"),
    ("broadcast_name", "BroadcastName"),
    ("driver_id", "DriverId"),
    ("driver_code", "Abbreviation"),
    ("first_name", "FirstName"),
    ("last_name", "LastName"),
    ("full_name", "FullName"),
    ("headshot_url", "HeadshotUrl"),
    ("country_code", "CountryCode"),
    ("team_name", "TeamName"),
    ("team_color", "TeamColor"),
    ("team_id", "TeamId"),
    ("finishing_position", "Position"),
    ("classified_position", "ClassifiedPosition"),
    ("grid_position", "GridPosition"),
    ("gap_or_total_driver_race_time_seconds", "Time"),
    ("race_status", "Status"),
    ("points", "Points"),
    ("completed_laps", "Laps"),
    ("loaded_at", "loaded_at"),
]

# A race is a season's event; an entry is one car in one race.
RACE = ["year", "event_id_within_year"]
ENTRY = ["year", "event_id_within_year", "driver_number"]

# Driver and team attributes that the season dimension carries, in order.
DIMENSION_ATTRIBUTES = [
    "team_name", "team_color", "broadcast_name", "driver_id", "driver_code",
    "first_name", "last_name", "full_name", "headshot_url", "country_code",
]
