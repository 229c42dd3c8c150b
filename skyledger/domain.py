"""Domain constants for the feed, the store and the map."""

from decimal import Decimal

# The statuses that the store accepts. Ties between statuses are broken in this order.
STORED_STATUSES = (
    "Drizzle",
    "Rain",
    "Snow",
    "Freezing drizzle",
    "Freezing rain",
    "Graupel",
    "Hail",
)

# Names of the forecast service's precipitation codes 0 to 7, and the fallback for other codes.
PRECIPITATION_NAMES = (
    "Drizzle",
    "Rain",
    "Sleet",
    "Snow",
    "Freezing drizzle",
    "Freezing rain",
    "Graupel",
    "Hail",
)
UNKNOWN_PRECIPITATION = "Unknown"

# Every status that a publisher can send: the stored statuses plus Sleet and Unknown.
PUBLISHED_STATUSES = (*PRECIPITATION_NAMES, UNKNOWN_PRECIPITATION)

# The forecast service's names for temperature (kelvin), wind (m/s) and precipitation code.
TEMPERATURE_PARAMETER = "temperature-0m"
WIND_PARAMETER = "wind-speed-10m"
PRECIPITATION_PARAMETER = "precipitation-type"
FORECAST_PARAMETERS = (TEMPERATURE_PARAMETER, WIND_PARAMETER, PRECIPITATION_PARAMETER)

# Requests that get no response, or one of these HTTP statuses, are retried.
RETRYABLE_HTTP_STATUSES = (500, 502, 503, 504)
MAX_RETRIES = 5

KELVIN_AT_ZERO_CELSIUS = 273.15

# Publishers send a missing temperature as 0 kelvin, which arrives as this value in Celsius.
MISSING_TEMPERATURE_SENTINEL = -273

LOCAL_ZONE = "Europe/Copenhagen"
DEFAULT_COUNTRY = "Denmark"
MAX_CITY_NAME_LENGTH = 100

# The map's bounding box in degrees (inclusive) and its grid dimensions.
MAP_SOUTH = Decimal("54.45")
MAP_NORTH = Decimal("57.95")
MAP_WEST = Decimal("7.85")
MAP_EAST = Decimal("15.25")
CELLS_PER_DEGREE = 4
GRID_ROWS = 14
GRID_COLUMNS = 30

EARTH_RADIUS_M = 6_371_000
