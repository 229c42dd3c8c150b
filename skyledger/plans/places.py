"""Geospatial queries over city locations and nearby readings."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import maps, neighbours
from skyledger.operators.cities import group_city_aliases
from skyledger.plans import sql_fragments as sql
from skyledger.sources.warehouse import open_history


def nearest_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Find each city's five nearest neighbours, as fallbacks for missing or suspect readings."""
    return neighbours.find_nearest_cities(open_history(spark, folder).cities())


NEAREST_CITIES_SQL = f"""WITH placed AS (SELECT * FROM city WHERE {sql.ON_MAP}),
pairs AS (
    SELECT a.id AS city_id, b.id AS neighbour_id, {sql.distance_metres("a", "b")} AS distance_m
    FROM placed a JOIN placed b ON a.id <> b.id)
SELECT city_id,
       row_number() OVER (PARTITION BY city_id ORDER BY distance_m, neighbour_id)::INT AS place,
       neighbour_id, distance_m
FROM pairs QUALIFY place <= 5"""


def neighbour_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find hourly city temperatures more than five degrees from the neighbours' median."""
    history = open_history(spark, folder)
    return neighbours.find_neighbour_outliers(history.readings(), history.cities())


NEIGHBOUR_OUTLIERS_SQL = f"""WITH {sql.HOURLY_MEANS}
SELECT own.city_id, own.hour_start, own.avg_temp, count(*)::INT AS neighbours,
       median(other.avg_temp::DECIMAL(6,3)) AS neighbour_median,
       (own.avg_temp - neighbour_median)::DECIMAL(7,3) AS deviation
FROM hourly own
JOIN ({NEAREST_CITIES_SQL}) n ON n.city_id = own.city_id
JOIN hourly other ON other.city_id = n.neighbour_id AND other.hour_start = own.hour_start
GROUP BY 1, 2, 3 HAVING neighbours >= 3 AND abs(deviation) > 5"""


def frost_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of neighbouring cities with frost for each day."""
    history = open_history(spark, folder)
    return neighbours.frost_regions(history.readings(), history.cities())


FROST_REGIONS_SQL = f"""WITH RECURSIVE {sql.READINGS},
nearest AS ({NEAREST_CITIES_SQL}),
adjacent AS (
    SELECT DISTINCT unnest([city_id, neighbour_id]) AS here,
           unnest([neighbour_id, city_id]) AS there
    FROM nearest),
frost AS (
    SELECT recorded_date AS frost_date, city_id, min(real_temp) AS lowest FROM readings
    WHERE real_temp < 0 AND {sql.ON_MAP} GROUP BY ALL),
reached AS (
    SELECT frost_date, city_id, city_id AS origin FROM frost
    UNION SELECT f.frost_date, f.city_id, origin FROM reached r
    JOIN adjacent ON here = r.city_id
    JOIN frost f ON f.frost_date = r.frost_date AND f.city_id = there AND origin < there)
SELECT frost_date, region_id, count(*) AS cities, min(lowest) AS lowest_temp
FROM (SELECT frost_date, city_id, min(origin) AS region_id FROM reached GROUP BY ALL)
JOIN frost USING (frost_date, city_id) GROUP BY ALL"""


def city_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each city to a group of stored cities that are aliases for the same place."""
    return group_city_aliases(open_history(spark, folder).cities())


CITY_ALIAS_GROUPS_SQL = f"""WITH RECURSIVE keyed AS (
    SELECT id, lower(trim(nfc_normalize(name), ' ')) AS spelling,
           CASE WHEN {sql.ON_MAP} THEN latitude || ' ' || longitude END AS spot
    FROM city),
linked AS (
    SELECT a.id AS here, b.id AS there
    FROM keyed a JOIN keyed b ON a.spelling = b.spelling OR a.spot = b.spot),
reached AS (
    SELECT id AS city_id, id AS other FROM city
    UNION SELECT city_id, there FROM reached JOIN linked ON here = other)
SELECT city_id, own.name, canonical_id, canonical.name AS canonical_name, group_size
FROM (SELECT city_id, min(other) AS canonical_id, count(*) AS group_size FROM reached GROUP BY ALL)
JOIN city own ON own.id = city_id JOIN city canonical ON canonical.id = canonical_id"""


def map_grid_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate readings by grid cell and UTC hour for a heat-map layer."""
    history = open_history(spark, folder)
    return maps.compute_hourly_grid(history.readings(), history.cities())


MAP_GRID_HOURLY_SQL = f"""WITH {sql.READINGS}
SELECT hour_start, floor((latitude - 54.45) * 4)::INT AS cell_row,
       floor((longitude - 7.85) * 4)::INT AS cell_col, count(DISTINCT city_id) AS cities,
       count(*) AS readings, {sql.mean("real_temp")} AS avg_temp, max(wind_speed_ms) AS max_wind
FROM readings WHERE {sql.ON_MAP} GROUP BY 1, 2, 3"""


def fill_temperature_map(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate city temperatures across the grid to build a complete map layer per day."""
    history = open_history(spark, folder)
    return maps.interpolate_temperature_map(history.readings(), history.cities())


OBSERVED_MAP_CELLS_SQL = f"""WITH {sql.READINGS}
SELECT recorded_date AS map_date, floor((latitude - 54.45) * 4)::INT AS cell_row,
       floor((longitude - 7.85) * 4)::INT AS cell_col, avg(real_temp) + 273.15 AS temp_kelvin
FROM readings
WHERE real_temp IS NOT NULL AND cell_row BETWEEN 0 AND 13 AND cell_col BETWEEN 0 AND 29
GROUP BY ALL"""
