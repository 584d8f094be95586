"""Reference SQL (DuckDB) for the jobs whose result plain SQL can state.

Each constant is a complete query over the tables registered as views under
their own names (``gps_points``, ``gps_uploads``, ``point_lines``,
``tile_store``). The grid is written out again from its definition: snapping
truncates toward zero (DuckDB's ``//`` on integers does), offsets are float32
at every step, and level ``z`` halves the global pixel coordinate ``z`` times.
Tests run these beside the Spark jobs and compare the rows.
"""

from __future__ import annotations

# Grid CTEs: distinct snapped points, their base tile, offsets and pixel, and
# the distinct set pixels of levels 0..{max_zoom}. Placeholders: {source} is a
# query producing lat_e7, lon_e7; {t} the tile size; {levels} max_zoom + 1.
_GRID_CTES = """
src AS ({source}),
snapped AS (SELECT DISTINCT lat_e7 // 1000 AS lat_e4, lon_e7 // 1000 AS lon_e4 FROM src),
fracs AS (SELECT *, (abs(lon_e4)::FLOAT / 10000::FLOAT) % 1::FLOAT AS fx,
                    (abs(lat_e4)::FLOAT / 10000::FLOAT) % 1::FLOAT AS fy FROM snapped),
offsets AS (SELECT lat_e4, lon_e4,
  (CASE WHEN lon_e4 < 0 THEN greatest(0, 179 + lon_e4 // 10000) ELSE 180 + lon_e4 // 10000 END)::INT AS x,
  (CASE WHEN lat_e4 > 0 THEN 90 ELSE 91 END - lat_e4 // 10000)::INT AS y,
  CASE WHEN lon_e4 < 0 THEN 1::FLOAT - fx ELSE fx END AS off_x,
  CASE WHEN lat_e4 > 0 THEN 1::FLOAT - fy ELSE fy END AS off_y FROM fracs),
located AS (SELECT *, floor(off_x * ({t} - 1)::FLOAT)::INT AS px,
                      floor(off_y * ({t} - 1)::FLOAT)::INT AS py FROM offsets),
levels AS (SELECT lat_e4, lon_e4, z::INT AS z,
  (((x::BIGINT * {t} + px) >> z) // {t})::INT AS x, (((y::BIGINT * {t} + py) >> z) // {t})::INT AS y,
  (((x::BIGINT * {t} + px) >> z) % {t})::INT AS px, (((y::BIGINT * {t} + py) >> z) % {t})::INT AS py
  FROM located, range({levels}) l(z)),
pixels AS (SELECT DISTINCT z, x, y, px, py FROM levels)"""

# Per tile of `pixels`: key, pixel count and MD5 of the dense t*t raster.
_DIGESTS = """
digests AS (
  SELECT z, x, y, x || '-' || y || '-' || z AS tile_key, count(*) AS n_pixels,
    md5(unhex(string_agg(repeat('00', gap) || '01', '' ORDER BY idx)
              || repeat('00', {t} * {t} - 1 - max(idx)))) AS raster_md5
  FROM (SELECT *, idx - lag(idx, 1, -1) OVER (PARTITION BY z, x, y ORDER BY idx) - 1 AS gap
        FROM (SELECT z, x, y, px + py * {t} AS idx FROM pixels))
  GROUP BY z, x, y)"""

_ALL_POINTS = "SELECT lat_e7, lon_e7 FROM gps_points"


def grid_sql(body: str, source: str = _ALL_POINTS, tile_size: int = 1201, max_zoom: int = 8,
             digests: bool = False) -> str:
    """A full query: the grid CTEs over ``source`` (plus tile digests), then ``body``."""
    ctes = _GRID_CTES.format(source=source, t=tile_size, levels=max_zoom + 1)
    if digests:
        ctes += "," + _DIGESTS.format(t=tile_size)
    return f"WITH {ctes}\n{body}"


SNAP_POINTS_SQL = "SELECT point_id, lat_e7 // 1000 AS lat_e4, lon_e7 // 1000 AS lon_e4 FROM gps_points"

DEDUPE_POINTS_SQL = grid_sql("SELECT lat_e4, lon_e4 FROM snapped")

DEDUPE_POINT_ROWS_SQL = """
SELECT point_id, any_value(upload_id) AS upload_id, any_value(lat_e7) AS lat_e7,
       any_value(lon_e7) AS lon_e7, any_value(recorded_at) AS recorded_at
FROM gps_points GROUP BY point_id"""

ASSIGN_TILES_SQL = grid_sql("SELECT lat_e4, lon_e4, x, y FROM offsets")

TILE_OFFSETS_SQL = grid_sql("SELECT lat_e4, lon_e4, off_x, off_y FROM offsets")

LOCATE_PIXELS_SQL = grid_sql("SELECT lat_e4, lon_e4, x, y, px, py FROM located")

WITH_TILE_KEY_SQL = grid_sql(
    "SELECT DISTINCT x, y, 0::INT AS z, x || '-' || y || '-0' AS tile_key FROM offsets"
)

WITH_TILE_ADDRESS_SQL = """
SELECT tile_key, split_part(tile_key, '-', 1)::INT AS x, split_part(tile_key, '-', 2)::INT AS y,
       split_part(tile_key, '-', 3)::INT AS z FROM tile_store"""

WITH_PARENT_SQL = """
SELECT tile_key, z, x, y, z + 1 AS parent_z, x // 2 AS parent_x, y // 2 AS parent_y,
       x % 2 AS qx, y % 2 AS qy FROM tile_store"""

LOCATE_POINTS_ALL_LEVELS_SQL = grid_sql(
    "SELECT lat_e4, lon_e4, z, x || '-' || y || '-' || z AS tile_key, px, py FROM levels"
)

TILE_HITS_SQL = grid_sql(
    "SELECT 0::INT AS z, x, y, px, py, count(*) AS n FROM located GROUP BY x, y, px, py"
)

RASTERIZE_SQL = grid_sql(
    "SELECT z, x, y, list(px + py * 1201 ORDER BY px + py * 1201) AS idx FROM pixels "
    "WHERE z = 0 GROUP BY z, x, y"
)

GROUP_BY_PARENT_SQL = grid_sql("""
SELECT 1::INT AS z, x // 2 AS x, y // 2 AS y, count(*) AS n_children, sum(n)::BIGINT AS n_child_pixels
FROM (SELECT x, y, count(*) AS n FROM pixels WHERE z = 0 GROUP BY x, y) GROUP BY x // 2, y // 2""")

MOSAIC_SQL = grid_sql("""
SELECT DISTINCT 1::INT AS z, x // 2 AS x, y // 2 AS y, ((x % 2) * 1201 + px)::INT AS mx,
       ((y % 2) * 1201 + py)::INT AS my FROM pixels WHERE z = 0""")

DOWNSAMPLE_SQL = grid_sql("SELECT z, x, y, px, py FROM pixels WHERE z = 1")

BUILD_PYRAMID_SQL = grid_sql("SELECT z, x, y, px, py FROM pixels")

DENSITY_PYRAMID_SQL = grid_sql("SELECT z, x, y, px, py, count(*) AS n FROM levels GROUP BY z, x, y, px, py")

RENDER_TILES_SQL = grid_sql("SELECT tile_key, z, n_pixels, raster_md5 FROM digests", digests=True)

BUILD_TILE_STORE_SQL = grid_sql(
    "SELECT tile_key, z, x, y, n_pixels, raster_md5 FROM digests", digests=True
)

BUILD_BASE_TILES_SQL = grid_sql(
    "SELECT tile_key, x, y, n_pixels, raster_md5 FROM digests WHERE z = 0", digests=True
)

BUILD_TILES_FOR_PERIOD_SQL = grid_sql(
    "SELECT tile_key, z, x, y, n_pixels, raster_md5 FROM digests",
    source="SELECT lat_e7, lon_e7 FROM gps_points WHERE recorded_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' "
           "AND recorded_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'",
    digests=True,
)

BUILD_TILES_FOR_BBOX_SQL = grid_sql(
    "SELECT tile_key, z, x, y, n_pixels, raster_md5 FROM digests",
    source="SELECT lat_e7, lon_e7 FROM gps_points WHERE lat_e7 BETWEEN 400000000 AND 520000000 "
           "AND lon_e7 BETWEEN -50000000 AND 150000000",
    digests=True,
)

BUILD_TILE_STORE_CUSTOM_GRID_SQL = grid_sql(
    "SELECT tile_key, z, x, y, n_pixels, raster_md5 FROM digests",
    tile_size=257, max_zoom=4, digests=True,
)

SORT_TILES_SQL = grid_sql("""
SELECT z, tile_key, row_number() OVER (ORDER BY z, tile_key COLLATE "C") AS pos
FROM (SELECT DISTINCT z, x || '-' || y || '-' || z AS tile_key FROM pixels)""")

TILE_PIXEL_COUNTS_SQL = grid_sql(
    "SELECT x || '-' || y || '-0' AS tile_key, count(*) AS n_pixels FROM pixels WHERE z = 0 GROUP BY x, y"
)

BASE_TILE_SUMMARY_SQL = """
WITH rows AS (SELECT point_id, lat_e7 // 1000 AS lat_e4, lon_e7 // 1000 AS lon_e4 FROM gps_points),
fr AS (SELECT *, (abs(lon_e4)::FLOAT / 10000::FLOAT) % 1::FLOAT AS fx,
                 (abs(lat_e4)::FLOAT / 10000::FLOAT) % 1::FLOAT AS fy FROM rows),
placed AS (SELECT point_id, lat_e4, lon_e4,
  (CASE WHEN lon_e4 < 0 THEN greatest(0, 179 + lon_e4 // 10000) ELSE 180 + lon_e4 // 10000 END)::INT AS x,
  (CASE WHEN lat_e4 > 0 THEN 90 ELSE 91 END - lat_e4 // 10000)::INT AS y,
  floor((CASE WHEN lon_e4 < 0 THEN 1::FLOAT - fx ELSE fx END) * 1200::FLOAT)::INT AS px,
  floor((CASE WHEN lat_e4 > 0 THEN 1::FLOAT - fy ELSE fy END) * 1200::FLOAT)::INT AS py FROM fr)
SELECT x || '-' || y || '-0' AS tile_key, count(*) AS n_rows, count(DISTINCT point_id) AS n_points,
       count(DISTINCT (lat_e4, lon_e4)) AS n_snapped, count(DISTINCT (px, py)) AS n_pixels
FROM placed GROUP BY x, y"""

PYRAMID_LEVEL_SUMMARY_SQL = grid_sql("""
SELECT z, count(*) AS n_tiles, sum(n)::BIGINT AS n_pixels, max(n) AS max_tile_pixels
FROM (SELECT z, x, y, count(*) AS n FROM pixels GROUP BY z, x, y) GROUP BY z""")

DENSEST_TILES_SQL = grid_sql("""
SELECT z, rank::INT AS rank, tile_key, n_pixels FROM (
  SELECT z, x || '-' || y || '-' || z AS tile_key, count(*) AS n_pixels,
         row_number() OVER (PARTITION BY z ORDER BY count(*) DESC, (x || '-' || y || '-' || z) COLLATE "C") AS rank
  FROM pixels GROUP BY z, x, y) WHERE rank <= 5""")

HOT_TILES_BY_POINTS_SQL = """
WITH fixes AS (SELECT DISTINCT point_id, lat_e7 // 1000 AS lat_e4, lon_e7 // 1000 AS lon_e4 FROM gps_points),
tiles AS (SELECT
  (CASE WHEN lon_e4 < 0 THEN greatest(0, 179 + lon_e4 // 10000) ELSE 180 + lon_e4 // 10000 END)::INT || '-' ||
  (CASE WHEN lat_e4 > 0 THEN 90 ELSE 91 END - lat_e4 // 10000)::INT || '-0' AS tile_key, count(*) AS n_points
  FROM fixes GROUP BY 1)
SELECT rank::INT AS rank, tile_key, n_points, share FROM (
  SELECT tile_key, n_points, n_points / sum(n_points) OVER () AS share,
         row_number() OVER (ORDER BY n_points DESC, tile_key COLLATE "C") AS rank FROM tiles)
WHERE rank <= 20"""

UPLOAD_TILE_FOOTPRINT_SQL = """
WITH fixes AS (SELECT DISTINCT point_id, upload_id, lat_e7 // 1000 AS lat_e4, lon_e7 // 1000 AS lon_e4,
                               recorded_at FROM gps_points)
SELECT f.upload_id, u.uploaded_at, count(DISTINCT point_id) AS n_points,
  count(DISTINCT (lat_e4, lon_e4)) AS n_snapped,
  count(DISTINCT ((CASE WHEN lon_e4 < 0 THEN greatest(0, 179 + lon_e4 // 10000) ELSE 180 + lon_e4 // 10000 END),
                  (CASE WHEN lat_e4 > 0 THEN 90 ELSE 91 END - lat_e4 // 10000))) AS n_base_tiles,
  min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM fixes f LEFT JOIN gps_uploads u USING (upload_id) GROUP BY f.upload_id, u.uploaded_at"""

UPLOAD_MARGINAL_COVERAGE_SQL = """
WITH rows AS (SELECT p.upload_id, u.uploaded_at, lat_e7 // 1000 AS lat_e4, lon_e7 // 1000 AS lon_e4
              FROM gps_points p JOIN gps_uploads u USING (upload_id)),
fr AS (SELECT *, (abs(lon_e4)::FLOAT / 10000::FLOAT) % 1::FLOAT AS fx,
                 (abs(lat_e4)::FLOAT / 10000::FLOAT) % 1::FLOAT AS fy FROM rows),
px AS (SELECT DISTINCT upload_id, uploaded_at,
  (CASE WHEN lon_e4 < 0 THEN greatest(0, 179 + lon_e4 // 10000) ELSE 180 + lon_e4 // 10000 END)::INT AS x,
  (CASE WHEN lat_e4 > 0 THEN 90 ELSE 91 END - lat_e4 // 10000)::INT AS y,
  floor((CASE WHEN lon_e4 < 0 THEN 1::FLOAT - fx ELSE fx END) * 1200::FLOAT)::INT AS px,
  floor((CASE WHEN lat_e4 > 0 THEN 1::FLOAT - fy ELSE fy END) * 1200::FLOAT)::INT AS py FROM fr),
firsts AS (SELECT x, y, px, py, arg_min(upload_id, (uploaded_at, upload_id)) AS upload_id
           FROM px GROUP BY x, y, px, py)
SELECT upload_id, uploaded_at, count(*) AS n_pixels,
       (SELECT count(*) FROM firsts f WHERE f.upload_id = p.upload_id) AS n_new_pixels
FROM px p GROUP BY upload_id, uploaded_at"""

POINT_QUALITY_REPORT_SQL = """
WITH fixes AS (SELECT point_id, any_value(upload_id) AS upload_id, any_value(lat_e7) AS lat_e7,
                      any_value(lon_e7) AS lon_e7, any_value(recorded_at) AS recorded_at
               FROM gps_points GROUP BY point_id)
SELECT (SELECT count(*) FROM gps_points) AS n_rows, count(*) AS n_points,
  (SELECT count(*) FROM gps_points) - count(*) AS n_repeated_rows,
  count(*) FILTER (WHERE lat_e7 = 0 AND lon_e7 = 0) AS n_null_island,
  count(*) FILTER (WHERE abs(lat_e7) > 900000000 OR abs(lon_e7) > 1800000000) AS n_out_of_range,
  count(*) FILTER (WHERE recorded_at IS NULL) AS n_null_time,
  count(*) FILTER (WHERE recorded_at > u.uploaded_at) AS n_ahead,
  count(*) FILTER (WHERE u.upload_id IS NULL) AS n_unknown_upload
FROM fixes f LEFT JOIN gps_uploads u USING (upload_id)"""

POINTS_IN_TILE_SQL = grid_sql("""
SELECT l.lat_e4, l.lon_e4, l.px, l.py, count(DISTINCT p.point_id) AS n_points
FROM levels l JOIN gps_points p ON p.lat_e7 // 1000 = l.lat_e4 AND p.lon_e7 // 1000 = l.lon_e4
WHERE l.z = 0 AND l.x = 188 AND l.y = 43
GROUP BY l.lat_e4, l.lon_e4, l.px, l.py""")

TILES_TO_REBUILD_SQL = grid_sql(
    """
SELECT x || '-' || y || '-' || z AS tile_key, z, x, y, count(DISTINCT point_id) AS n_points,
       (x || '-' || y || '-' || z) IN (SELECT tile_key FROM tile_store) AS in_store
FROM levels l JOIN (SELECT DISTINCT point_id, lat_e7 // 1000 AS lat_e4, lon_e7 // 1000 AS lon_e4 FROM src) r
  USING (lat_e4, lon_e4)
GROUP BY z, x, y""",
    source="SELECT point_id, lat_e7, lon_e7 FROM gps_points WHERE upload_id IN "
           "(SELECT upload_id FROM gps_uploads WHERE uploaded_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00')",
)

EXPORT_TILE_CELLS_SQL = """
SELECT encode(tile_key) AS row_key, encode('tile') AS family, encode('gps') AS qualifier, payload AS value
FROM tile_store WHERE payload IS NOT NULL"""

TILE_BOUNDS_SQL = """
WITH lon AS (SELECT range AS v FROM range(-1800000, 1800001)),
lat AS (SELECT range AS v FROM range(-900000, 900001)),
lon_px AS (SELECT v,
  (CASE WHEN v < 0 THEN greatest(0, 179 + v // 10000) ELSE 180 + v // 10000 END)::BIGINT * 1201
  + floor((CASE WHEN v < 0 THEN 1::FLOAT - (abs(v)::FLOAT / 10000::FLOAT) % 1::FLOAT
               ELSE (abs(v)::FLOAT / 10000::FLOAT) % 1::FLOAT END) * 1200::FLOAT)::BIGINT AS g FROM lon),
lat_px AS (SELECT v,
  (CASE WHEN v > 0 THEN 90 ELSE 91 END - v // 10000)::BIGINT * 1201
  + floor((CASE WHEN v > 0 THEN 1::FLOAT - (abs(v)::FLOAT / 10000::FLOAT) % 1::FLOAT
               ELSE (abs(v)::FLOAT / 10000::FLOAT) % 1::FLOAT END) * 1200::FLOAT)::BIGINT AS g FROM lat),
lon_b AS (SELECT z::INT AS z, ((g >> z) // 1201)::INT AS x, min(v) AS lo, max(v) AS hi
          FROM lon_px, range(9) l(z) GROUP BY 1, 2),
lat_b AS (SELECT z::INT AS z, ((g >> z) // 1201)::INT AS y, min(v) AS lo, max(v) AS hi
          FROM lat_px, range(9) l(z) GROUP BY 1, 2)
SELECT t.tile_key, t.z, a.lo AS lat_min_e4, a.hi AS lat_max_e4, o.lo AS lon_min_e4, o.hi AS lon_max_e4
FROM tile_store t LEFT JOIN lat_b a ON a.z = t.z AND a.y = t.y LEFT JOIN lon_b o ON o.z = t.z AND o.x = t.x"""

def _period_points(start: str, end: str) -> str:
    return ("SELECT lat_e7, lon_e7 FROM gps_points "
            f"WHERE recorded_at >= TIMESTAMPTZ '{start}+00' AND recorded_at < TIMESTAMPTZ '{end}+00'")


_PERIOD_A_PIXELS = grid_sql("SELECT z, x, y, px, py FROM pixels",
                            source=_period_points("2026-04-01 00:00:00", "2026-07-01 00:00:00"))
_PERIOD_B_PIXELS = grid_sql("SELECT z, x, y, px, py FROM pixels",
                            source=_period_points("2026-07-01 00:00:00", "2026-10-01 00:00:00"))

COVERAGE_CHANGE_BETWEEN_PERIODS_SQL = f"""
SELECT x || '-' || y || '-' || z AS tile_key, z,
  count(*) FILTER (WHERE in_a) AS n_pixels_a, count(*) FILTER (WHERE in_b) AS n_pixels_b,
  count(*) FILTER (WHERE in_a AND in_b) AS n_pixels_both,
  CASE WHEN count(*) FILTER (WHERE in_a) = 0 THEN 'new'
       WHEN count(*) FILTER (WHERE in_b) = 0 THEN 'gone'
       WHEN count(*) FILTER (WHERE in_a AND in_b) = count(*) THEN 'same'
       ELSE 'changed' END AS status
FROM (SELECT coalesce(a.z, b.z) AS z, coalesce(a.x, b.x) AS x, coalesce(a.y, b.y) AS y,
             a.z IS NOT NULL AS in_a, b.z IS NOT NULL AS in_b
      FROM ({_PERIOD_A_PIXELS}) a FULL JOIN ({_PERIOD_B_PIXELS}) b
        ON a.z = b.z AND a.x = b.x AND a.y = b.y AND a.px = b.px AND a.py = b.py)
GROUP BY z, x, y"""

_UPLOAD_TILES_CTES = """
rows AS (SELECT upload_id, lat_e7 // 1000 AS lat_e4, lon_e7 // 1000 AS lon_e4 FROM gps_points),
fr AS (SELECT *, (abs(lon_e4)::FLOAT / 10000::FLOAT) % 1::FLOAT AS fx,
                 (abs(lat_e4)::FLOAT / 10000::FLOAT) % 1::FLOAT AS fy FROM rows),
located AS (SELECT upload_id,
  (CASE WHEN lon_e4 < 0 THEN greatest(0, 179 + lon_e4 // 10000) ELSE 180 + lon_e4 // 10000 END)::BIGINT AS x,
  (CASE WHEN lat_e4 > 0 THEN 90 ELSE 91 END - lat_e4 // 10000)::BIGINT AS y,
  floor((CASE WHEN lon_e4 < 0 THEN 1::FLOAT - fx ELSE fx END) * 1200::FLOAT)::BIGINT AS px,
  floor((CASE WHEN lat_e4 > 0 THEN 1::FLOAT - fy ELSE fy END) * 1200::FLOAT)::BIGINT AS py FROM fr),
touched AS (SELECT DISTINCT upload_id, z::INT AS z, (((x * 1201 + px) >> z) // 1201)::INT AS x,
                   (((y * 1201 + py) >> z) // 1201)::INT AS y FROM located, range(9) l(z)),
dated AS (SELECT t.*, u.uploaded_at FROM touched t JOIN gps_uploads u USING (upload_id))"""

UPLOAD_NEW_TILES_BY_LEVEL_SQL = f"""
WITH {_UPLOAD_TILES_CTES},
firsts AS (SELECT z, x, y, arg_min(upload_id, (uploaded_at, upload_id)) AS upload_id FROM dated GROUP BY z, x, y)
SELECT upload_id, uploaded_at, z, count(*) AS n_tiles,
       (SELECT count(*) FROM firsts f WHERE f.upload_id = d.upload_id AND f.z = d.z) AS n_new_tiles
FROM dated d GROUP BY upload_id, uploaded_at, z"""

STALE_TILES_SQL = """
WITH rows AS (SELECT upload_id, lat_e7 // 1000 AS lat_e4, lon_e7 // 1000 AS lon_e4 FROM gps_points),
fr AS (SELECT *, (abs(lon_e4)::FLOAT / 10000::FLOAT) % 1::FLOAT AS fx,
                 (abs(lat_e4)::FLOAT / 10000::FLOAT) % 1::FLOAT AS fy FROM rows),
located AS (SELECT upload_id,
  (CASE WHEN lon_e4 < 0 THEN greatest(0, 179 + lon_e4 // 10000) ELSE 180 + lon_e4 // 10000 END)::BIGINT AS x,
  (CASE WHEN lat_e4 > 0 THEN 90 ELSE 91 END - lat_e4 // 10000)::BIGINT AS y,
  floor((CASE WHEN lon_e4 < 0 THEN 1::FLOAT - fx ELSE fx END) * 1200::FLOAT)::BIGINT AS px,
  floor((CASE WHEN lat_e4 > 0 THEN 1::FLOAT - fy ELSE fy END) * 1200::FLOAT)::BIGINT AS py FROM fr),
touched AS (SELECT DISTINCT upload_id, z::INT AS z, (((x * 1201 + px) >> z) // 1201)::INT AS x,
                   (((y * 1201 + py) >> z) // 1201)::INT AS y FROM located, range(9) l(z)),
dated AS (SELECT t.*, u.uploaded_at FROM touched t JOIN gps_uploads u USING (upload_id)),
stored AS (SELECT DISTINCT tile_key, z, x, y, written_at FROM tile_store)
SELECT s.tile_key, s.z, s.written_at, count(d.upload_id) AS n_uploads,
  count(*) FILTER (WHERE d.uploaded_at > s.written_at) AS n_late_uploads,
  max(d.uploaded_at) AS last_uploaded_at,
  CASE WHEN count(d.upload_id) = 0 THEN 'unsupported'
       WHEN count(*) FILTER (WHERE d.uploaded_at > s.written_at) > 0 THEN 'stale'
       ELSE 'current' END AS status
FROM stored s LEFT JOIN dated d ON d.z = s.z AND d.x = s.x AND d.y = s.y
GROUP BY s.tile_key, s.z, s.x, s.y, s.written_at"""

ORACLE_SQL = {
    "snap_points": SNAP_POINTS_SQL,
    "dedupe_points": DEDUPE_POINTS_SQL,
    "dedupe_point_rows": DEDUPE_POINT_ROWS_SQL,
    "assign_tiles": ASSIGN_TILES_SQL,
    "tile_offsets": TILE_OFFSETS_SQL,
    "locate_pixels": LOCATE_PIXELS_SQL,
    "with_tile_key": WITH_TILE_KEY_SQL,
    "with_tile_address": WITH_TILE_ADDRESS_SQL,
    "with_parent": WITH_PARENT_SQL,
    "locate_points_all_levels": LOCATE_POINTS_ALL_LEVELS_SQL,
    "tile_hits": TILE_HITS_SQL,
    "rasterize": RASTERIZE_SQL,
    "group_by_parent": GROUP_BY_PARENT_SQL,
    "mosaic": MOSAIC_SQL,
    "downsample": DOWNSAMPLE_SQL,
    "build_pyramid": BUILD_PYRAMID_SQL,
    "density_pyramid": DENSITY_PYRAMID_SQL,
    "render_tiles": RENDER_TILES_SQL,
    "build_tile_store": BUILD_TILE_STORE_SQL,
    "build_base_tiles": BUILD_BASE_TILES_SQL,
    "build_tiles_for_period": BUILD_TILES_FOR_PERIOD_SQL,
    "build_tiles_for_bbox": BUILD_TILES_FOR_BBOX_SQL,
    "build_tile_store_custom_grid": BUILD_TILE_STORE_CUSTOM_GRID_SQL,
    "sort_tiles": SORT_TILES_SQL,
    "tile_pixel_counts": TILE_PIXEL_COUNTS_SQL,
    "base_tile_summary": BASE_TILE_SUMMARY_SQL,
    "pyramid_level_summary": PYRAMID_LEVEL_SUMMARY_SQL,
    "densest_tiles": DENSEST_TILES_SQL,
    "hot_tiles_by_points": HOT_TILES_BY_POINTS_SQL,
    "upload_tile_footprint": UPLOAD_TILE_FOOTPRINT_SQL,
    "upload_marginal_coverage": UPLOAD_MARGINAL_COVERAGE_SQL,
    "point_quality_report": POINT_QUALITY_REPORT_SQL,
    "points_in_tile": POINTS_IN_TILE_SQL,
    "tiles_to_rebuild": TILES_TO_REBUILD_SQL,
    "export_tile_cells": EXPORT_TILE_CELLS_SQL,
    "tile_bounds": TILE_BOUNDS_SQL,
    "coverage_change_between_periods": COVERAGE_CHANGE_BETWEEN_PERIODS_SQL,
    "stale_tiles": STALE_TILES_SQL,
    "upload_new_tiles_by_level": UPLOAD_NEW_TILES_BY_LEVEL_SQL,
}
