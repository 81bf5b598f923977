"""DuckDB SQL stating what the fire and HCHO jobs return, over the raw tables as views."""

# The value of each site's pixel in every band-1 file of each variable.
SAMPLES_CTE = """
grids AS (
  SELECT source_path, regexp_extract(source_path, '([^/]+)/[^/]*$', 1) AS variable,
         CAST(regexp_extract(source_path, 'Month_([0-9]+)', 1) AS INTEGER) AS month,
         x0, y0, dx, dy, width, height
  FROM sat_grids
),
site_px AS (
  SELECT s.site, g.source_path, g.variable, g.month,
         CAST(floor((s.lat - g.y0) / g.dy) AS INTEGER) AS "row",
         CAST(floor((s.lon - g.x0) / g.dx) AS INTEGER) AS col, g.width, g.height
  FROM sites s CROSS JOIN grids g
),
samples AS (
  SELECT p.site, p.variable, p.month, p."row", p.col,
         CASE WHEN isnan(r.pixel_values[p.col - r.col0 + 1]) THEN NULL
              ELSE r.pixel_values[p.col - r.col0 + 1] END AS value
  FROM site_px p JOIN sat_rows r ON r.source_path = p.source_path AND r."row" = p."row" AND r.band = 1
  WHERE p.col >= 0 AND p.col < p.width AND p."row" >= 0 AND p."row" < p.height
    AND p.col >= r.col0 AND p.col < r.col0 + len(r.pixel_values)
),
monthly_fires AS (SELECT CAST(month(acq_date) AS INTEGER) AS month, count(*) AS fire_count
                  FROM fire_detections GROUP BY 1),
series AS (
  SELECT s.site, s.month, s.value AS sat_hcho, f.fire_count
  FROM samples s LEFT JOIN monthly_fires f USING (month) WHERE s.variable = 'HCHO'
)
"""


def _hex(gridsize: int, points: str, extra: str) -> str:
    """Hexagon centres for the rows of ``points`` on a grid over their own extent."""
    ny = {50: 28, 60: 34}[gridsize]
    return f"""
ext AS (SELECT min(longitude) AS x_lo, max(longitude) AS x_hi, min(latitude) AS ymin, max(latitude) AS ymax
        FROM {points}),
grid AS (SELECT x_lo - 1e-9 * (x_hi - x_lo) AS xmin, x_hi + 1e-9 * (x_hi - x_lo) AS xmax, ymin, ymax FROM ext),
cell AS (SELECT xmin, ymin, (xmax - xmin) / {gridsize} AS sx, (ymax - ymin) / {ny} AS sy FROM grid),
uv AS (SELECT p.*, c.xmin, c.ymin, c.sx, c.sy, (p.longitude - c.xmin) / c.sx AS u, (p.latitude - c.ymin) / c.sy AS v
       FROM {points} p CROSS JOIN cell c),
pick AS (
  SELECT *, round_even(u, 0) AS au, round_even(v, 0) AS av, floor(u) AS fu, floor(v) AS fv FROM uv
),
hexed AS (
  SELECT *, CASE WHEN (u - au) * (u - au) + 3.0 * ((v - av) * (v - av))
                      < ((u - fu) - 0.5) * ((u - fu) - 0.5) + 3.0 * (((v - fv) - 0.5) * ((v - fv) - 0.5))
                 THEN xmin + au * sx ELSE xmin + (fu + 0.5) * sx END AS hex_x,
            CASE WHEN (u - au) * (u - au) + 3.0 * ((v - av) * (v - av))
                      < ((u - fu) - 0.5) * ((u - fu) - 0.5) + 3.0 * (((v - fv) - 0.5) * ((v - fv) - 0.5))
                 THEN ymin + av * sy ELSE ymin + (fv + 0.5) * sy END AS hex_y
  FROM pick
) {extra}"""


DAILY_FIRE_COUNTS_SQL = "SELECT acq_date, count(*) AS fires FROM fire_detections GROUP BY acq_date"

MONTHLY_FIRE_COUNTS_SQL = (
    "SELECT CAST(month(acq_date) AS INTEGER) AS month, count(*) AS fire_count FROM fire_detections GROUP BY 1"
)

INGEST_FIRE_DETECTIONS_SQL = """
SELECT acq_date, CAST(month(acq_date) AS INTEGER) AS month, CAST(substr(acq_time, 1, 2) AS INTEGER) AS acq_hour,
       latitude, longitude, frp, confidence, daynight
FROM fire_detections
"""

FIRE_HCHO_REPORT_SQL = "WITH " + SAMPLES_CTE + " SELECT * FROM series"

MONTHLY_HCHO_FIRE_INNER_SQL = "WITH " + SAMPLES_CTE + " SELECT * FROM series WHERE fire_count IS NOT NULL"

FIRE_HCHO_CORRELATION_SQL = "WITH " + SAMPLES_CTE + """
SELECT regr_count(sat_hcho, fire_count) AS n_pairs,
       CASE WHEN regr_sxx(sat_hcho, fire_count) > 0 AND regr_syy(sat_hcho, fire_count) > 0
            THEN regr_sxy(sat_hcho, fire_count) / sqrt(regr_sxx(sat_hcho, fire_count) * regr_syy(sat_hcho, fire_count))
       END AS r
FROM series
"""

TOP_SITES_BY_HCHO_SQL = "WITH " + SAMPLES_CTE + """,
means AS (SELECT site, avg(sat_hcho) AS mean_hcho FROM series GROUP BY site)
SELECT CAST(row_number() OVER (ORDER BY mean_hcho DESC NULLS LAST, site) AS INTEGER) AS rank, site, mean_hcho
FROM means ORDER BY rank LIMIT 10
"""

HCHO_MAGNITUDE_MARKERS_SQL = "WITH " + SAMPLES_CTE + """,
means AS (SELECT site, avg(sat_hcho) AS mean_hcho FROM series GROUP BY site)
SELECT m.site, s.lat, s.lon, m.mean_hcho, m.mean_hcho * 100000.0 AS radius,
       CASE WHEN m.mean_hcho IS NOT NULL THEN m.site || '<br>Mean HCHO=' || printf('%.6f', m.mean_hcho) END AS label
FROM means m LEFT JOIN sites s USING (site)
"""

SAMPLE_RASTER_AT_SITES_SQL = "WITH " + SAMPLES_CTE + " SELECT * FROM samples"

FIRE_HEX_CELLS_SQL = "WITH " + _hex(60, "fire_detections", "SELECT latitude, longitude, acq_date, hex_x, hex_y FROM hexed")

FIRE_COUNT_HEXBINS_SQL = "WITH " + _hex(
    50, "fire_detections", "SELECT hex_x, hex_y, count(*) AS fires FROM hexed GROUP BY hex_x, hex_y")


def _power(season: str, cond: str) -> str:
    pts = f"(SELECT longitude, latitude, frp FROM fire_detections WHERE frp IS NOT NULL AND {cond})"
    return "(WITH " + _hex(60, pts, f"SELECT '{season}' AS season, hex_x, hex_y, count(*) AS detections, "
                                     "sum(frp) AS total_frp FROM hexed GROUP BY hex_x, hex_y") + ")"


FIRE_POWER_HEXBINS_SQL = " UNION ALL ".join([
    "SELECT * FROM " + _power("year", "TRUE"),
    "SELECT * FROM " + _power("oct_nov", "month(acq_date) IN (10, 11)"),
    "SELECT * FROM " + _power("mar_may", "month(acq_date) IN (3, 4, 5)"),
])

REGIONAL_FIRE_EXPOSURE_SQL = """
WITH days AS (SELECT DISTINCT site, CAST(ts AS DATE) AS date FROM readings),
apart AS (
  SELECT s.site, f.acq_date AS date, CASE WHEN NOT isnan(f.frp) THEN f.frp END AS frp,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(f.latitude - s.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(f.latitude)) * pow(sin(radians(f.longitude - s.lon) / 2), 2)))) AS km
  FROM sites s CROSS JOIN fire_detections f
),
near AS (SELECT site, date, count(*) AS fires, sum(frp) AS total_frp, min(km) AS nearest_km
         FROM apart WHERE km <= 100 GROUP BY site, date)
SELECT d.site, d.date, CASE WHEN s.site IS NOT NULL THEN coalesce(n.fires, 0) END AS fires,
       CASE WHEN s.site IS NOT NULL THEN coalesce(n.total_frp, 0) END AS total_frp, n.nearest_km
FROM days d LEFT JOIN sites s USING (site) LEFT JOIN near n ON n.site = d.site AND n.date = d.date
"""
