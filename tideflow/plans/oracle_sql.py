"""Independent DuckDB SQL for the named queries, used to check the Spark jobs.

Each constant is one complete query over the tables registered as views under
their own names (``gps_pings``, ``districts``, ``ping_lines``,
``ping_csv_lines``).  The SQL deliberately uses different algorithms from the
Spark jobs: containment is a nested-loop even-odd count over every polygon
edge (no grid), first and last districts come from a join back to per-car
minima and maxima (no window), and rounding goes through decimal text.
Constants are written as doubles (``1e-2``), since both engines read ``0.01``
as a decimal.
"""

from __future__ import annotations


def _round5(v: str) -> str:
    """Round half away from zero on the shortest decimal text of a double."""
    return f"CAST(round(CAST(CAST({v} AS VARCHAR) AS DECIMAL(38,15)), 5) AS DOUBLE)"


_TRIM = r"regexp_replace({v}, '^\s+|\s+$', '', 'g')"


def _trim(v: str) -> str:
    return _TRIM.format(v=v)


def _finite(v: str) -> str:
    """Finite decimal text -> DOUBLE, else NULL."""
    parsed = (
        f"CASE WHEN regexp_full_match({v}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"THEN TRY_CAST({_trim(v)} AS DOUBLE) END"
    )
    return f"CASE WHEN NOT isinf({parsed}) THEN {parsed} END"


_TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _strict_ts(v: str, fraction: bool) -> str:
    pattern = _TIME_RE + ("(\\.[0-9]{1,6})?" if fraction else "")
    return f"CASE WHEN regexp_full_match({v}, '{pattern}') THEN TRY_CAST({v} AS TIMESTAMP) END"


def _district_id(v: str) -> str:
    return f"CASE WHEN regexp_full_match({_trim(v)}, '[+-]?[0-9]+') THEN TRY_CAST({_trim(v)} AS INTEGER) END"


_SLOT_LABEL = (
    "lpad(CAST(hour({t}) AS VARCHAR), 2, '0') || CASE WHEN minute({t}) < 30 THEN '0' ELSE '5' END"
)

# -- shared building blocks ---------------------------------------------------------------

_BASE = f"""
slot_pings AS (
  SELECT CAST(receive_time AS DATE) AS day, {_SLOT_LABEL.format(t='receive_time')} AS slot,
         car_id, receive_time, longitude, latitude
  FROM gps_pings
  WHERE receive_time IS NOT NULL AND epoch_us(receive_time) % 1800000000 <> 0),
dist AS (
  SELECT row_number() OVER () AS drow, objectid, name, {_district_id('objectid')} AS district_id,
         {_round5('cx')} AS cx, {_round5('cy')} AS cy,
         list_transform(rings, lambda r: list_transform(r, lambda p: list_transform(p, lambda v: {_round5('v')}))) AS rings
  FROM districts),
ring_rows AS (SELECT drow, unnest(rings) AS ring FROM dist),
ring_pts AS (
  SELECT drow, ring, len(ring) AS n, unnest(generate_series(1, len(ring))) AS k
  FROM ring_rows WHERE len(ring) > 0),
edges AS (
  SELECT drow, ring[k][1] AS x1, ring[k][2] AS y1, ring[(k % n) + 1][1] AS x2, ring[(k % n) + 1][2] AS y2,
         least(ring[k][2], ring[(k % n) + 1][2]) AS ylo, greatest(ring[k][2], ring[(k % n) + 1][2]) AS yhi
  FROM ring_pts),
days AS (SELECT DISTINCT CAST(receive_time AS DATE) AS day FROM gps_pings WHERE receive_time IS NOT NULL),
cal AS (
  SELECT day, lpad(CAST(k // 2 AS VARCHAR), 2, '0') || CASE WHEN k % 2 = 0 THEN '0' ELSE '5' END AS slot, k
  FROM days, range(48) t(k))
"""


def _tagging(points: str) -> str:
    """Containment of every row of ``points`` (with a unique ``pid``) in every district row."""
    return f"""
hits AS (
  SELECT p.pid, e.drow,
         sum(CASE WHEN (e.y1 > p.latitude) <> (e.y2 > p.latitude)
                   AND p.longitude < (e.x2 - e.x1) * (p.latitude - e.y1) / (e.y2 - e.y1) + e.x1
                  THEN 1 ELSE 0 END) AS crossings,
         bool_or(p.longitude >= least(e.x1, e.x2) AND p.longitude <= greatest(e.x1, e.x2)
                 AND (e.x2 - e.x1) * (p.latitude - e.y1) - (e.y2 - e.y1) * (p.longitude - e.x1) = 0) AS on_edge
  FROM {points} p JOIN edges e ON p.latitude >= e.ylo AND p.latitude <= e.yhi
  WHERE p.longitude IS NOT NULL AND p.latitude IS NOT NULL
  GROUP BY p.pid, e.drow),
inside AS (SELECT pid, drow FROM hits WHERE crossings % 2 = 1 AND NOT on_edge)
"""


_TAGGED = (
    _BASE
    + ", pts AS (SELECT row_number() OVER () AS pid, * FROM slot_pings),"
    + _tagging("pts")
    + """,
tagged AS (
  SELECT p.pid, p.day, p.slot, p.car_id, p.receive_time, p.longitude, p.latitude,
         d.drow, d.objectid, d.district_id, d.name, d.cx, d.cy, d.rings
  FROM inside h JOIN pts p ON p.pid = h.pid JOIN dist d ON d.drow = h.drow)
"""
)

_FLOWS = (
    _TAGGED
    + """,
secs AS (
  SELECT day, slot, car_id, district_id, cx, cy, epoch_us(receive_time) // 1000000 AS sec
  FROM tagged WHERE car_id IS NOT NULL),
car_ends AS (SELECT day, slot, car_id, min(sec) AS first_sec, max(sec) AS last_sec FROM secs GROUP BY day, slot, car_id),
first_seen AS (
  SELECT DISTINCT s.day, s.slot, s.car_id, s.district_id, s.cx, s.cy, s.sec
  FROM secs s JOIN car_ends m ON s.day = m.day AND s.slot = m.slot AND s.car_id = m.car_id AND s.sec = m.first_sec),
last_seen AS (
  SELECT DISTINCT s.day, s.slot, s.car_id, s.district_id, s.cx, s.cy, s.sec
  FROM secs s JOIN car_ends m ON s.day = m.day AND s.slot = m.slot AND s.car_id = m.car_id AND s.sec = m.last_sec),
od AS (
  SELECT f.day, f.slot, f.district_id AS o_id, f.cx AS o_cx, f.cy AS o_cy,
         l.district_id AS d_id, l.cx AS d_cx, l.cy AS d_cy, CAST(count(DISTINCT f.car_id) AS DOUBLE) AS count
  FROM first_seen f JOIN last_seen l ON f.day = l.day AND f.slot = l.slot AND f.car_id = l.car_id
  GROUP BY f.day, f.slot, f.district_id, f.cx, f.cy, l.district_id, l.cx, l.cy),
od_id AS (
  SELECT f.day, f.slot, f.district_id AS o_id, l.district_id AS d_id, CAST(count(DISTINCT f.car_id) AS DOUBLE) AS count
  FROM first_seen f JOIN last_seen l ON f.day = l.day AND f.slot = l.slot AND f.car_id = l.car_id
  GROUP BY f.day, f.slot, f.district_id, l.district_id),
od_net AS (
  SELECT a.day, a.slot, a.o_id, a.o_cx, a.o_cy, a.d_id, a.d_cx, a.d_cy, a.count - b.count AS c
  FROM od a JOIN od b ON a.day = b.day AND a.slot = b.slot AND b.o_id = a.d_id AND b.d_id = a.o_id),
od_net_id AS (
  SELECT a.day, a.slot, a.o_id, a.d_id, a.count - b.count AS c
  FROM od_id a JOIN od_id b ON a.day = b.day AND a.slot = b.slot AND b.o_id = a.d_id AND b.d_id = a.o_id),
od_flow AS (SELECT day, slot, o_cx AS x, o_cy AS y, d_cx AS i, d_cy AS j, c FROM od_net WHERE c > 0),
origin_totals AS (SELECT day, slot, o_id AS id, sum(count) AS count FROM od GROUP BY day, slot, o_id, o_cx, o_cy),
destination_totals AS (SELECT day, slot, d_id AS id, sum(count) AS count FROM od GROUP BY day, slot, d_id, d_cx, d_cy),
tide AS (
  SELECT DISTINCT o.day, o.slot, b.rings, o.count - t.count AS c
  FROM origin_totals o JOIN destination_totals t ON o.day = t.day AND o.slot = t.slot AND o.id = t.id
  JOIN dist b ON b.district_id = o.id),
tide_id AS (SELECT DISTINCT t.day, t.slot, b.objectid AS i, t.c FROM tide t JOIN dist b ON b.rings = t.rings),
dpc AS (
  SELECT t.day, t.slot, b.rings, CAST(count(*) AS DOUBLE) AS c
  FROM tagged t JOIN dist b ON b.district_id = t.district_id GROUP BY t.day, t.slot, b.rings),
dpc_id AS (
  SELECT t.day, t.slot, b.objectid AS i, CAST(count(*) AS DOUBLE) AS c
  FROM tagged t JOIN dist b ON b.district_id = t.district_id GROUP BY t.day, t.slot, b.objectid),
grid1 AS (
  SELECT day, slot, floor(longitude / 1e-2) * 1e-2 AS xmin, floor(latitude / 1e-2) * 1e-2 AS ymin,
         (floor(longitude / 1e-2) + 1) * 1e-2 AS xmax, (floor(latitude / 1e-2) + 1) * 1e-2 AS ymax,
         CAST(count(*) AS DOUBLE) AS c
  FROM tagged GROUP BY day, slot, floor(longitude / 1e-2), floor(latitude / 1e-2)),
grid2 AS (
  SELECT day, slot, floor(longitude / 2e-2) * 2e-2 AS xmin, floor(latitude / 2e-2) * 2e-2 AS ymin,
         (floor(longitude / 2e-2) + 1) * 2e-2 AS xmax, (floor(latitude / 2e-2) + 1) * 2e-2 AS ymax,
         CAST(count(*) AS DOUBLE) AS c
  FROM tagged GROUP BY day, slot, floor(longitude / 2e-2), floor(latitude / 2e-2)),
slot_counts AS (
  SELECT cal.day, cal.slot, CAST(count(t.pid) AS DOUBLE) AS c
  FROM cal LEFT JOIN tagged t ON t.day = cal.day AND t.slot = cal.slot GROUP BY cal.day, cal.slot),
od_daily AS (
  SELECT day, o_id, d_id, sum(count) AS trips, CAST(count(*) AS INTEGER) AS slots FROM od_id GROUP BY day, o_id, d_id)
"""
)


def _with(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select.strip()


# -- slots --------------------------------------------------------------------------------

SLOT_PINGS_SQL = _with(_BASE, "SELECT day, slot, car_id, receive_time, longitude, latitude FROM slot_pings")

SLOT_PINGS_HALF_OPEN_SQL = f"""
SELECT CAST(receive_time AS DATE) AS day, {_SLOT_LABEL.format(t='receive_time')} AS slot,
       car_id, receive_time, longitude, latitude
FROM gps_pings WHERE receive_time IS NOT NULL
"""

SLOT_CALENDAR_SQL = _with(
    _BASE,
    """SELECT day, slot, CAST(day AS TIMESTAMP) + to_minutes(CAST(k * 30 AS BIGINT)) AS slot_start,
              CAST(day AS TIMESTAMP) + to_minutes(CAST(k * 30 + 30 AS BIGINT)) AS slot_end FROM cal""",
)

# -- tagging and flows ----------------------------------------------------------------------

TAG_PINGS_SQL = _with(
    _TAGGED, "SELECT day, slot, car_id, receive_time, longitude, latitude, district_id, name, cx, cy FROM tagged"
)
FIRST_SEEN_SQL = _with(_FLOWS, "SELECT day, slot, car_id, district_id, cx, cy, sec FROM first_seen")
LAST_SEEN_SQL = _with(_FLOWS, "SELECT day, slot, car_id, district_id, cx, cy, sec FROM last_seen")
OD_COUNTS_SQL = _with(_FLOWS, "SELECT * FROM od")
OD_COUNTS_BY_ID_SQL = _with(_FLOWS, "SELECT * FROM od_id")
OD_NET_SQL = _with(_FLOWS, "SELECT * FROM od_net")
OD_NET_BY_ID_SQL = _with(_FLOWS, "SELECT * FROM od_net_id")
OD_FLOW_SQL = _with(_FLOWS, "SELECT * FROM od_flow")
ORIGIN_TOTALS_SQL = _with(_FLOWS, "SELECT * FROM origin_totals")
DESTINATION_TOTALS_SQL = _with(_FLOWS, "SELECT * FROM destination_totals")
DISTRICT_TIDE_SQL = _with(_FLOWS, "SELECT day, slot, rings, c FROM tide")
DISTRICT_TIDE_BY_ID_SQL = _with(_FLOWS, "SELECT * FROM tide_id")
DISTRICT_TIDE_BY_NAME_SQL = _with(
    _FLOWS, "SELECT t.day, t.slot, b.name, t.c FROM tide t JOIN dist b ON b.rings = t.rings"
)
DISTRICT_PING_COUNT_SQL = _with(_FLOWS, "SELECT day, slot, rings, c FROM dpc")
DISTRICT_PING_COUNT_BY_ID_SQL = _with(_FLOWS, "SELECT * FROM dpc_id")
DISTRICT_PING_COUNT_BY_NAME_SQL = _with(
    _FLOWS, "SELECT a.day, a.slot, b.name, a.c FROM dpc a JOIN dist b ON b.rings = a.rings"
)
GRID_COUNT_001_SQL = _with(_FLOWS, "SELECT * FROM grid1")
GRID_COUNT_002_SQL = _with(_FLOWS, "SELECT * FROM grid2")
SLOT_TAGGED_COUNTS_SQL = _with(_FLOWS, "SELECT * FROM slot_counts")

PRODUCT_VALUE_RANGE_SQL = "WITH " + _FLOWS.strip() + """,
vals AS (
  SELECT 'STOD' AS p, day, slot, c FROM od_flow
  UNION ALL SELECT 'STTP', day, slot, c FROM tide
  UNION ALL SELECT 'STAGG', day, slot, c FROM dpc
  UNION ALL SELECT 'AGG1', day, slot, c FROM grid1
  UNION ALL SELECT 'AGG2', day, slot, c FROM grid2),
labels AS (SELECT unnest(['STOD', 'STTP', 'STAGG', 'AGG1', 'AGG2']) AS p)
SELECT l.p, cal.day, cal.slot, min(v.c) AS n, max(v.c) AS x
FROM labels l CROSS JOIN cal LEFT JOIN vals v ON v.p = l.p AND v.day = cal.day AND v.slot = cal.slot
GROUP BY l.p, cal.day, cal.slot
"""

# -- rollups --------------------------------------------------------------------------------

DAILY_OD_MATRIX_SQL = _with(_FLOWS, "SELECT * FROM od_daily")

DAILY_DISTRICT_PING_TOTALS_SQL = _with(
    _FLOWS,
    """SELECT day, i, sum(c) AS pings, arg_min(slot, struct_pack(a := -c, b := slot)) AS peak_slot, max(c) AS peak_c
       FROM dpc_id GROUP BY day, i""",
)

DAILY_DISTRICT_TIDE_BY_ID_SQL = _with(
    _FLOWS,
    """SELECT day, i, sum(c) AS net, CAST(count(DISTINCT slot) AS INTEGER) AS slots,
              CAST(count(DISTINCT CASE WHEN c > 0 THEN slot END) AS INTEGER) AS out_slots
       FROM tide_id GROUP BY day, i""",
)

SLOT_PROFILE_ACROSS_DAYS_SQL = _with(
    _FLOWS,
    """SELECT slot, CAST(count(*) AS INTEGER) AS days, avg(c) AS mean_c, min(c) AS min_c, max(c) AS max_c
       FROM slot_counts GROUP BY slot""",
)

TOP_TIDE_DISTRICTS_SQL = "WITH " + _FLOWS.strip() + """,
best AS (SELECT day, slot, i, max(c) AS c FROM tide_id GROUP BY day, slot, i)
SELECT day, slot, rank, i, c FROM (
  SELECT day, slot, CAST(row_number() OVER (PARTITION BY day, slot ORDER BY c DESC, i ASC) AS INTEGER) AS rank, i, c
  FROM best) WHERE rank <= 10
"""

BUSIEST_GRID_CELLS_SQL = "WITH " + _FLOWS.strip() + """,
per_day AS (SELECT day, xmin, ymin, sum(c) AS pings FROM grid1 GROUP BY day, xmin, ymin)
SELECT day, rank, xmin, ymin, pings FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY pings DESC, xmin ASC, ymin ASC) AS INTEGER) AS rank,
         xmin, ymin, pings FROM per_day) WHERE rank <= 20
"""

DISTINCT_CARS_PER_DISTRICT_SQL = _with(
    _FLOWS,
    """SELECT day, slot, district_id, count(DISTINCT car_id) AS cars, count(*) AS pings
       FROM tagged WHERE car_id IS NOT NULL AND district_id IS NOT NULL GROUP BY day, slot, district_id""",
)

UNTAGGED_PING_SHARE_SQL = "WITH " + _FLOWS.strip() + """,
hit_pids AS (SELECT DISTINCT pid FROM inside),
per_ping AS (SELECT p.day, p.slot, p.pid, h.pid IS NOT NULL AS hit FROM pts p LEFT JOIN hit_pids h ON h.pid = p.pid)
SELECT cal.day, cal.slot, count(pp.pid) AS pings, count(pp.pid) FILTER (WHERE NOT pp.hit) AS untagged,
       CASE WHEN count(pp.pid) > 0 THEN CAST(count(pp.pid) FILTER (WHERE NOT pp.hit) AS DOUBLE) / count(pp.pid) END AS share
FROM cal LEFT JOIN per_ping pp ON pp.day = cal.day AND pp.slot = cal.slot GROUP BY cal.day, cal.slot
"""

CAR_SLOT_PRESENCE_SQL = "WITH " + _FLOWS.strip() + """,
pres AS (
  SELECT day, slot, car_id, count(*) AS pings, min(epoch_us(receive_time) // 1000000) AS first_sec,
         max(epoch_us(receive_time) // 1000000) AS last_sec
  FROM slot_pings WHERE car_id IS NOT NULL GROUP BY day, slot, car_id),
touched AS (
  SELECT day, slot, car_id, count(DISTINCT district_id) AS n
  FROM tagged WHERE car_id IS NOT NULL GROUP BY day, slot, car_id)
SELECT p.day, p.slot, p.car_id, p.pings, p.first_sec, p.last_sec, CAST(coalesce(t.n, 0) AS INTEGER) AS districts
FROM pres p LEFT JOIN touched t ON t.day = p.day AND t.slot = p.slot AND t.car_id = p.car_id
"""

CAR_DAILY_ACTIVITY_SQL = """
WITH base AS (
  SELECT CAST(receive_time AS DATE) AS day, car_id, epoch_us(receive_time) // 1000000 AS sec,
         hour(receive_time) * 2 + CASE WHEN minute(receive_time) >= 30 THEN 1 ELSE 0 END AS half
  FROM gps_pings WHERE car_id IS NOT NULL AND receive_time IS NOT NULL),
per_car AS (
  SELECT day, car_id, count(*) AS pings, count(DISTINCT sec) AS distinct_seconds,
         CAST(count(DISTINCT half) AS INTEGER) AS active_slots
  FROM base GROUP BY day, car_id)
SELECT day, car_id, pings, distinct_seconds, active_slots,
       CAST(pings AS DOUBLE) / sum(pings) OVER (PARTITION BY day) AS share_of_day
FROM per_car
"""

# -- quality --------------------------------------------------------------------------------

_PING_COLS = (
    "car_id, is_alarm, is_empty, top_light, elevated, is_brake, receive_time, gps_time, "
    "longitude, latitude, speed, direction, satellite"
)

DEDUP_PINGS_SQL = f"SELECT DISTINCT {_PING_COLS} FROM gps_pings"

QUARANTINE_BAD_PINGS_SQL = f"""
SELECT * FROM (
  SELECT {_PING_COLS},
         CASE WHEN car_id IS NULL THEN 'null_car'
              WHEN receive_time IS NULL THEN 'null_time'
              WHEN longitude IS NULL OR latitude IS NULL THEN 'null_position'
              WHEN longitude = 0 AND latitude = 0 THEN 'zero_position'
              WHEN longitude < -180 OR longitude > 180 OR latitude < -90 OR latitude > 90 THEN 'out_of_range'
         END AS reason
  FROM gps_pings) WHERE reason IS NOT NULL
"""

PING_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT {_PING_COLS}, count(*) AS k FROM gps_pings GROUP BY ALL)
SELECT CAST(receive_time AS DATE) AS day,
       CAST(sum(k) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN car_id IS NULL THEN k ELSE 0 END) AS BIGINT) AS null_car,
       CAST(sum(CASE WHEN longitude IS NULL OR latitude IS NULL THEN k ELSE 0 END) AS BIGINT) AS null_position,
       CAST(sum(CASE WHEN longitude = 0 AND latitude = 0 THEN k ELSE 0 END) AS BIGINT) AS zero_position,
       CAST(sum(k) - count(*) AS BIGINT) AS repeated,
       CAST(sum(CASE WHEN epoch_us(receive_time) % 1800000000 = 0 THEN k ELSE 0 END) AS BIGINT) AS on_bound,
       count(DISTINCT car_id) AS cars
FROM d GROUP BY CAST(receive_time AS DATE)
"""

LATE_PING_REPORT_SQL = f"""
WITH r AS (
  SELECT CAST(receive_time AS DATE) AS day, receive_time, {_strict_ts('gps_time', False)} AS gps
  FROM gps_pings WHERE receive_time IS NOT NULL)
SELECT day, count(*) AS rows,
       count(*) FILTER (WHERE gps IS NULL) AS unreadable,
       count(*) FILTER (WHERE gps IS NOT NULL AND receive_time > gps + INTERVAL 5 MINUTE) AS late,
       count(*) FILTER (WHERE gps IS NOT NULL AND receive_time > gps + INTERVAL 5 MINUTE AND CAST(gps AS DATE) < day) AS other_day,
       max(epoch_us(receive_time) // 1000000 - epoch_us(gps) // 1000000) AS max_delay_s
FROM r GROUP BY day
"""

# -- ingest ---------------------------------------------------------------------------------

CLEAN_FEED_LINES_SQL = """
SELECT source_file, line_no,
       array_to_string(list_filter(string_split(line, '|'), lambda x, i: i <> 2 AND i <> 8), ',') AS line
FROM ping_lines
"""


def _load_csv(lines: str) -> str:
    f = "string_split(line, ',')"
    cols = []
    for k, name in enumerate(_PING_COLS.split(", "), start=1):
        field = f"{f}[{k}]"
        if name == "receive_time":
            cols.append(f"{_strict_ts(field, True)} AS {name}")
        elif name == "gps_time":
            cols.append(f"{field} AS {name}")
        else:
            cols.append(f"{_finite(field)} AS {name}")
    return f"SELECT source_file, line_no, {', '.join(cols)} FROM {lines} WHERE line_no <> 1"


LOAD_PING_CSV_SQL = _load_csv("ping_csv_lines")

FEED_TO_PING_TABLE_SQL = "WITH cleaned AS (" + CLEAN_FEED_LINES_SQL.strip() + ")\n" + _load_csv("cleaned")

FEED_LINE_AUDIT_SQL = f"""
WITH f AS (SELECT source_file, line_no, line, string_split(line, '|') AS parts FROM ping_lines)
SELECT source_file, line_no, CAST(len(parts) AS INTEGER) AS fields,
       CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
            WHEN len(parts) <> 15 THEN 'bad_count'
            WHEN NOT coalesce(regexp_full_match(parts[1], '\\s*[+-]?[0-9]+\\s*'), false)
              OR {_strict_ts(_trim('parts[9]'), False)} IS NULL
              OR {_finite('parts[11]')} IS NULL OR {_finite('parts[12]')} IS NULL OR {_finite('parts[13]')} IS NULL
              OR {_finite('parts[14]')} IS NULL OR {_finite('parts[15]')} IS NULL THEN 'bad_value'
            ELSE 'ok' END AS status
FROM f
"""

# -- district map ---------------------------------------------------------------------------

ROUND_DISTRICT_COORDS_SQL = f"""
SELECT objectid, name, {_round5('cx')} AS cx, {_round5('cy')} AS cy,
       list_transform(rings, lambda r: list_transform(r, lambda p: list_transform(p, lambda v: {_round5('v')}))) AS rings
FROM districts
"""

LOAD_DISTRICTS_SQL = f"""
SELECT objectid, {_district_id('objectid')} AS district_id, name, cx, cy, rings,
       CAST(len(rings) AS INTEGER) AS ring_count, CAST(len(flatten(rings)) AS INTEGER) AS vertex_count,
       list_min(list_transform(flatten(rings), lambda p: p[1])) AS min_x,
       list_min(list_transform(flatten(rings), lambda p: p[2])) AS min_y,
       list_max(list_transform(flatten(rings), lambda p: p[1])) AS max_x,
       list_max(list_transform(flatten(rings), lambda p: p[2])) AS max_y
FROM districts
"""

DUPLICATE_DISTRICT_IDS_SQL = f"""
WITH d AS (SELECT {_district_id('objectid')} AS district_id, objectid, name, cx, cy FROM districts)
SELECT district_id, objectid, name, cx, cy, copies FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY district_id) AS INTEGER) AS copies FROM d WHERE district_id IS NOT NULL)
WHERE copies >= 2
"""

SHARED_SHAPE_DISTRICTS_SQL = _with(
    _BASE,
    """SELECT objectid, name, group_size, first_objectid FROM (
         SELECT objectid, name, CAST(count(*) OVER (PARTITION BY rings) AS INTEGER) AS group_size,
                min(objectid) OVER (PARTITION BY rings) AS first_objectid FROM dist)
       WHERE group_size >= 2""",
)

DISTRICT_VALIDATION_SQL = f"""
WITH d AS (
  SELECT objectid, name, cx, cy, rings, {_trim('objectid')} AS t,
         count(*) OVER (PARTITION BY {_trim('objectid')}) AS same_id
  FROM districts),
p AS (
  SELECT objectid, name, cx, cy, 'bad_id' AS problem FROM d WHERE NOT coalesce(regexp_full_match(t, '[+-]?[0-9]+'), false)
  UNION ALL SELECT objectid, name, cx, cy, 'padded_id' FROM d WHERE t <> objectid
  UNION ALL SELECT objectid, name, cx, cy, 'dup_id' FROM d WHERE same_id > 1
  UNION ALL SELECT objectid, name, cx, cy, 'null_centre' FROM d WHERE cx IS NULL OR cy IS NULL
  UNION ALL SELECT objectid, name, cx, cy, 'null_name' FROM d WHERE name IS NULL
  UNION ALL SELECT objectid, name, cx, cy, 'open_ring' FROM d
    WHERE len(list_filter(rings, lambda r: len(r) > 0 AND r[1] IS DISTINCT FROM r[len(r)])) > 0
  UNION ALL SELECT objectid, name, cx, cy, 'short_ring' FROM d WHERE len(list_filter(rings, lambda r: len(r) < 4)) > 0)
SELECT * FROM p
"""

DISTRICT_OVERLAP_PAIRS_SQL = (
    "WITH "
    + _BASE.strip()
    + ", pts AS (SELECT row_number() OVER () AS pid, longitude, latitude FROM gps_pings"
    + " WHERE longitude IS NOT NULL AND latitude IS NOT NULL),"
    + _tagging("pts")
    + """,
named AS (SELECT h.pid, h.drow, d.objectid FROM inside h JOIN dist d ON d.drow = h.drow)
SELECT CASE WHEN a.objectid <= b.objectid THEN a.objectid ELSE b.objectid END AS objectid_a,
       CASE WHEN a.objectid <= b.objectid THEN b.objectid ELSE a.objectid END AS objectid_b,
       count(*) AS shared
FROM named a JOIN named b ON a.pid = b.pid AND a.drow < b.drow
GROUP BY a.drow, b.drow, objectid_a, objectid_b
"""
)

JSON_ARRAY_PACKAGING_SQL = "WITH " + _FLOWS.strip() + """,
docs AS (
  SELECT day, slot,
         string_agg('{"x":' || coalesce(CAST(x AS VARCHAR), 'null') || ',"y":' || coalesce(CAST(y AS VARCHAR), 'null')
                    || ',"i":' || coalesce(CAST(i AS VARCHAR), 'null') || ',"j":' || coalesce(CAST(j AS VARCHAR), 'null')
                    || ',"c":' || coalesce(CAST(c AS VARCHAR), 'null') || '}', ',' || chr(10) ORDER BY x, y, i, j, c) AS body
  FROM od_flow GROUP BY day, slot)
SELECT cal.day, cal.slot,
       CASE WHEN d.body IS NULL THEN '[' || chr(10) || ']' ELSE '[' || chr(10) || d.body || ']' END AS document
FROM cal LEFT JOIN docs d ON d.day = cal.day AND d.slot = cal.slot
"""


# -- trips --------------------------------------------------------------------------------

# The same flows over the pings sent with a passenger aboard (is_empty exactly 0).
_OCCUPIED_FLOWS = _FLOWS.replace(
    "FROM gps_pings\n  WHERE receive_time IS NOT NULL AND",
    "FROM gps_pings\n  WHERE is_empty = 0 AND receive_time IS NOT NULL AND",
    1,
)

OCCUPIED_OD_COUNTS_SQL = _with(_OCCUPIED_FLOWS, "SELECT * FROM od_id")

# Dwell by a join to each located second's successor (no window).
DISTRICT_DWELL_MINUTES_SQL = "WITH " + _TAGGED.strip() + """,
located AS (
  SELECT DISTINCT day, slot, car_id, epoch_us(receive_time) // 1000000 AS sec
  FROM slot_pings WHERE car_id IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL),
nxt AS (
  SELECT a.day, a.slot, a.car_id, a.sec, min(b.sec) AS next_sec
  FROM located a JOIN located b ON a.day = b.day AND a.slot = b.slot AND a.car_id = b.car_id AND b.sec > a.sec
  GROUP BY a.day, a.slot, a.car_id, a.sec),
in_d AS (
  SELECT DISTINCT day, slot, car_id, epoch_us(receive_time) // 1000000 AS sec, district_id
  FROM tagged WHERE car_id IS NOT NULL AND district_id IS NOT NULL),
stay AS (
  SELECT n.day, n.slot, n.car_id, x.district_id, n.next_sec - n.sec AS gap
  FROM nxt n
  JOIN in_d x ON x.day = n.day AND x.slot = n.slot AND x.car_id = n.car_id AND x.sec = n.sec
  JOIN in_d y ON y.day = n.day AND y.slot = n.slot AND y.car_id = n.car_id AND y.sec = n.next_sec
             AND y.district_id = x.district_id)
SELECT day, slot, district_id, count(DISTINCT car_id) AS cars, CAST(sum(gap) AS DOUBLE) / 6e1 AS dwell_minutes
FROM stay GROUP BY day, slot, district_id
"""

HUB_SHARE_BY_SLOT_SQL = "WITH " + _FLOWS.strip() + """,
ends AS (
  SELECT day, o_id AS id, count FROM od_id WHERE o_id IS NOT NULL
  UNION ALL
  SELECT day, d_id, count FROM od_id WHERE d_id IS NOT NULL AND (o_id IS NULL OR o_id <> d_id)),
score AS (SELECT day, id, sum(count) AS trips FROM ends GROUP BY day, id),
hubs AS (
  SELECT day, id FROM (
    SELECT day, id, row_number() OVER (PARTITION BY day ORDER BY trips DESC, id) AS r FROM score)
  WHERE r <= 5),
flagged AS (
  SELECT o.day, o.slot, o.count,
         EXISTS (SELECT 1 FROM hubs h WHERE h.day = o.day AND (h.id = o.o_id OR h.id = o.d_id)) AS hub
  FROM od_id o),
per AS (
  SELECT day, slot, sum(count) AS trips, sum(CASE WHEN hub THEN count ELSE 0 END) AS hub_trips
  FROM flagged GROUP BY day, slot)
SELECT cal.day, cal.slot, CAST(coalesce(per.trips, 0) AS DOUBLE) AS trips,
       CAST(coalesce(per.hub_trips, 0) AS DOUBLE) AS hub_trips,
       CASE WHEN coalesce(per.trips, 0) > 0 THEN CAST(per.hub_trips AS DOUBLE) / per.trips END AS share
FROM cal LEFT JOIN per ON per.day = cal.day AND per.slot = cal.slot
"""

OD_TRIP_DURATIONS_SQL = "WITH " + _FLOWS.strip() + """,
car_pairs AS (
  SELECT DISTINCT f.day, f.slot, f.car_id, f.district_id AS o_id, l.district_id AS d_id,
         CAST(m.last_sec - m.first_sec AS DOUBLE) / 6e1 AS minutes
  FROM first_seen f
  JOIN last_seen l ON f.day = l.day AND f.slot = l.slot AND f.car_id = l.car_id
  JOIN car_ends m ON m.day = f.day AND m.slot = f.slot AND m.car_id = f.car_id)
SELECT day, slot, o_id, d_id, count(*) AS cars, avg(minutes) AS mean_minutes, max(minutes) AS max_minutes
FROM car_pairs GROUP BY day, slot, o_id, d_id
"""
