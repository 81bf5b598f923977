"""DuckDB SQL stating what the hotspot jobs return, over the raw tables as views."""

# Band-1 cells of every raster file, with variable and month from the file name.
CELLS_CTE = """
strips AS (
  SELECT regexp_extract(source_path, '([^/]+)/[^/]*$', 1) AS variable,
         CAST(regexp_extract(source_path, 'Month_([0-9]+)', 1) AS INTEGER) AS month,
         "row", col0, pixel_values
  FROM sat_rows WHERE band = 1
),
raw_cells AS (
  SELECT variable, month, "row", col0 + pos - 1 AS col, pixel_values[pos] AS raw
  FROM (SELECT *, generate_subscripts(pixel_values, 1) AS pos FROM strips)
),
cells AS (
  SELECT variable, month, "row", col,
         CASE WHEN isnan(raw) OR raw < 0 THEN NULL ELSE raw END AS value
  FROM raw_cells
),
hcho AS (SELECT * FROM cells WHERE variable = 'HCHO'),
scored AS (
  SELECT *, (value - avg(value) OVER px) / nullif(stddev_pop(value) OVER px, 0) AS z
  FROM hcho WINDOW px AS (PARTITION BY "row", col)
)
"""

MASK_INVALID_PIXELS_SQL = "WITH " + CELLS_CTE + """
SELECT variable, month, "row", col, value FROM cells
"""

ANNUAL_HCHO_COMPOSITE_SQL = "WITH " + CELLS_CTE + """
SELECT "row", col, avg(value) AS mean_hcho, count(value) AS n_valid, count(*) AS n_months
FROM hcho GROUP BY "row", col
"""

STRICT_ANNUAL_COMPOSITE_SQL = "WITH " + CELLS_CTE + """
SELECT "row", col,
       CASE WHEN count((CASE WHEN isnan(raw) THEN NULL ELSE raw END)) = count(*) THEN avg((CASE WHEN isnan(raw) THEN NULL ELSE raw END)) END AS mean_hcho,
       count(*) AS n_months
FROM raw_cells WHERE variable = 'HCHO' GROUP BY "row", col
"""

SEASONAL_HCHO_COMPOSITES_SQL = "WITH " + CELLS_CTE + """,
seasons(season, month) AS (VALUES ('burning', 10), ('burning', 11), ('burning', 12), ('burning', 1),
                                  ('forest', 3), ('forest', 4), ('forest', 5))
SELECT season, "row", col, avg(value) AS mean_hcho
FROM hcho JOIN seasons USING (month) GROUP BY season, "row", col
"""

PIXEL_BASELINE_STATS_SQL = "WITH " + CELLS_CTE + """
SELECT "row", col, count(value) AS n_valid, avg(value) AS mean, nullif(stddev_pop(value), 0) AS sd
FROM hcho GROUP BY "row", col
"""

PIXEL_ZSCORES_SQL = "WITH " + CELLS_CTE + """
SELECT month, "row", col, value, z FROM scored WHERE value IS NOT NULL
"""

MONTHLY_HOTSPOT_SUMMARY_SQL = "WITH " + CELLS_CTE + """,
months AS (
  SELECT DISTINCT CAST(regexp_extract(source_path, 'Month_([0-9]+)', 1) AS INTEGER) AS month
  FROM sat_grids WHERE regexp_extract(source_path, '([^/]+)/[^/]*$', 1) = 'HCHO'
  UNION SELECT DISTINCT month FROM hcho
)
SELECT m.month, count(s.z) FILTER (WHERE s.z > 2) AS hotspot_pixels, max(s.z) AS max_zscore
FROM months m LEFT JOIN scored s ON s.month = m.month GROUP BY m.month
"""

HOTSPOT_FREQUENCY_SQL = "WITH " + CELLS_CTE + """
SELECT "row", col, count(*) FILTER (WHERE z > 2) AS hotspot_months FROM scored GROUP BY "row", col
"""

HOTSPOT_CELLS_SQL = "WITH " + CELLS_CTE + """,
grids AS (
  SELECT CAST(regexp_extract(source_path, 'Month_([0-9]+)', 1) AS INTEGER) AS month, x0, y0, dx, dy
  FROM sat_grids WHERE regexp_extract(source_path, '([^/]+)/[^/]*$', 1) = 'HCHO'
)
SELECT s.month, s."row", s.col, g.x0 + (s.col + 0.5) * g.dx AS lon, g.y0 + (s."row" + 0.5) * g.dy AS lat,
       s.value, s.z
FROM scored s JOIN grids g USING (month) WHERE s.z > 2
"""

RASTER_PROFILE_SQL = "WITH " + CELLS_CTE + """
SELECT variable, count(DISTINCT month) AS layers, max("row") + 1 AS height, max(col) + 1 AS width,
       min(value) AS min_value, max(value) AS max_value, count(value) AS valid_cells
FROM cells GROUP BY variable
"""

INGEST_RASTER_CELLS_SQL = "WITH " + CELLS_CTE + """
SELECT variable, month, "row", col, (CASE WHEN isnan(raw) THEN NULL ELSE raw END) AS value FROM raw_cells
"""

HCHO_HOTSPOT_REPORT_SQL = MONTHLY_HOTSPOT_SUMMARY_SQL

HOTSPOT_FIRE_OVERLAP_SQL = "WITH " + CELLS_CTE + """,
grids AS (
  SELECT CAST(regexp_extract(source_path, 'Month_([0-9]+)', 1) AS INTEGER) AS month, x0, y0, dx, dy, width, height
  FROM sat_grids WHERE regexp_extract(source_path, '([^/]+)/[^/]*$', 1) = 'HCHO'
),
located AS (
  SELECT g.month, CAST(floor((f.latitude - g.y0) / g.dy) AS INTEGER) AS "row",
         CAST(floor((f.longitude - g.x0) / g.dx) AS INTEGER) AS col, f.frp, g.width, g.height
  FROM fire_detections f JOIN grids g ON g.month = month(f.acq_date)
),
per_pixel AS (
  SELECT month, "row", col, count(*) AS fires, sum(frp) AS total_frp FROM located
  WHERE "row" >= 0 AND "row" < height AND col >= 0 AND col < width GROUP BY month, "row", col
)
SELECT s.month, s."row", s.col, s.z, coalesce(p.fires, 0) AS fires, coalesce(p.total_frp, 0.0) AS total_frp
FROM scored s LEFT JOIN per_pixel p USING (month, "row", col) WHERE s.z > 2
"""
