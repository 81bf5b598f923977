"""Column names shared by the readings, feature and model tables."""

# The 16 station measures kept after ingest, in readings column order.
MEASURES = [
    "pm25", "pm10", "no", "no2", "nox", "nh3", "so2", "co", "ozone",
    "air_temp", "rh", "wind_speed", "wind_dir", "rainfall", "pressure", "solar_rad",
]

# The six mostly empty measures that ingest drops.
SPARSE_MEASURES = ["o_xylene", "xylene", "toluene", "eth_benzene", "mp_xylene", "vws"]

# All 22 measure columns of the raw readings, in table order.
ALL_MEASURES = MEASURES + SPARSE_MEASURES

# Measures that are concentrations and therefore can never be negative.
CONCENTRATIONS = ["pm25", "pm10", "no", "no2", "nox", "nh3", "so2", "co", "ozone"]

# The raw readings table, in column order.
READINGS_COLUMNS = ["site", "monitor_id", "ts"] + ALL_MEASURES + ["received_at"]

# Reanalysis weather variables, in the order they are reported.
WEATHER_VARIABLES = ["u10", "v10", "t2m", "d2m", "sp", "blh"]

# Satellite pollutants, as named by the raster folders, and their panel columns.
SATELLITE_VARIABLES = ["HCHO", "NO2", "SO2", "CO"]
SATELLITE_COLUMNS = ["sat_hcho", "sat_no2", "sat_so2", "sat_co"]

# Features of the monthly PM2.5 network, in training order.
MONTHLY_FEATURES = MEASURES[1:] + SATELLITE_COLUMNS

# Features of the daily tree models, in training order.
DAILY_FEATURES = [
    "no2", "so2", "co", "ozone", "air_temp", "rh", "wind_speed", "rainfall", "pressure",
    "month", "dayofyear", "city_id",
    "u10", "v10", "t2m", "d2m", "sp", "blh",
    "fire_count", "pm25_lag1",
]

# Columns of the daily feature table, in output order.
DAILY_FEATURE_TABLE = (
    ["site", "date"] + MEASURES + ["month", "dayofyear", "city_id"]
    + WEATHER_VARIABLES + ["fire_count", "pm25_lag1"]
)
