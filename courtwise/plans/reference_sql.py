"""Reference SQL (DuckDB dialect) stating what each query returns.

Each constant is a self-contained query over the raw sources registered
as views under their own names (``court_usage``, ``club_members``, ...).
The tests run them with DuckDB and compare the result with the Spark
job's. They are written in a different shape from the Spark plans: the
overlap rule as ``NOT EXISTS``, the tiling as a union of slot kinds,
dedup as ``ROW_NUMBER``.
"""

from __future__ import annotations

# --- Shared fragments ----------------------------------------------------------------------

_PCT = "CAST(CAST(((20000 * ({n}) + ({d})) // (2 * ({d}))) AS DECIMAL(23,0)) * 0.01 AS DECIMAL(23,2))"


def pct(n: str, d: str) -> str:
    """Half-up percentage with two places, NULL on a zero denominator."""
    return f"CASE WHEN ({d}) <> 0 THEN {_PCT.format(n=n, d=d)} END"


def _clock(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({col}), '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]') "
        f"THEN CAST(try_cast(trim({col}) AS TIMESTAMP) AS TIME) ELSE try_cast(trim({col}) AS TIME) END"
    )


STAGED_BOOKINGS = f"""
staged AS (
    SELECT
        CAST(startdatum AS DATE) AS reservation_date,
        CAST({_clock('begintijd')} AS VARCHAR) AS start_time,
        CAST({_clock('eindtijd')} AS VARCHAR) AS end_time,
        uren AS duration_in_hours,
        CAST(regexp_extract(banen, '(\\d+)$', 1) AS BIGINT) AS court_number,
        inschrijver_persoon1 AS player_1, persoon2 AS player_2, persoon3 AS player_3, persoon4 AS player_4,
        CAST(ROUND(clublidnummer) AS BIGINT) AS member_id,
        type AS reservation_type,
        beschrijving AS event_description
    FROM court_usage
),
staged_s AS (
    SELECT *,
        hour(CAST(start_time AS TIME)) * 3600 + minute(CAST(start_time AS TIME)) * 60
            + second(CAST(start_time AS TIME)) AS start_s,
        hour(CAST(end_time AS TIME)) * 3600 + minute(CAST(end_time AS TIME)) * 60
            + second(CAST(end_time AS TIME)) AS end_s
    FROM staged
)"""

RESERVATIONS = f"""{STAGED_BOOKINGS},
ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY court_number, reservation_date, start_time
        ORDER BY end_time NULLS LAST, reservation_type NULLS LAST, event_description NULLS LAST,
                 member_id NULLS LAST, player_1 NULLS LAST, player_2 NULLS LAST, player_3 NULLS LAST,
                 player_4 NULLS LAST, duration_in_hours NULLS LAST) AS rn
    FROM staged_s
),
res AS (
    SELECT *,
        md5(CAST(court_number AS VARCHAR) || '-' || strftime(reservation_date, '%Y-%m-%d') || '-'
            || coalesce(start_time, '_null_')) AS reservation_id,
        CAST(reservation_date AS TIMESTAMP) + to_seconds(start_s) AS reservation_start,
        CAST(reservation_date AS TIMESTAMP) + to_seconds(end_s) AS reservation_end,
        CAST(end_s // 60 - start_s // 60 AS BIGINT) AS duration_in_mins
    FROM ranked WHERE rn = 1
)"""

SURVIVORS = f"""{RESERVATIONS},
in_hours AS (
    SELECT * FROM res WHERE start_s >= 28800 AND end_s <= 82800 AND end_s > start_s
),
survivors AS (
    SELECT * FROM in_hours b
    WHERE NOT EXISTS (
        SELECT 1 FROM in_hours e
        WHERE e.court_number = b.court_number AND e.reservation_date = b.reservation_date
          AND e.start_s < b.start_s AND e.end_s > b.start_s)
)"""

_WINTER = (
    "(reservation_date BETWEEN DATE '2022-01-01' AND DATE '2022-03-19' "
    "OR reservation_date BETWEEN DATE '2022-12-06' AND DATE '2023-03-26')"
)

GRID = """
grid AS (
    SELECT c.court_number, CAST(d.day AS DATE) AS reservation_date
    FROM (SELECT DISTINCT court_number FROM staged WHERE court_number IS NOT NULL) c,
         range(DATE '2022-01-01', DATE '2024-07-01', INTERVAL 1 DAY) d(day)
)"""


def _fmt(sec: str) -> str:
    return f"printf('%02d:%02d:%02d', (({sec}) // 3600) % 24, (({sec}) % 3600) // 60, ({sec}) % 60)"


SLOTS = f"""{SURVIVORS},
{GRID},
seq AS (
    SELECT *,
        LEAD(start_s) OVER (PARTITION BY court_number, reservation_date ORDER BY start_s) AS next_s,
        ROW_NUMBER() OVER (PARTITION BY court_number, reservation_date ORDER BY start_s) AS pos,
        ROW_NUMBER() OVER (PARTITION BY court_number, reservation_date ORDER BY start_s DESC) AS rpos
    FROM survivors
),
raw_slots AS (
    SELECT court_number, reservation_date, start_s AS s, end_s AS e, reservation_type AS t,
           event_description AS x, reservation_id AS id FROM seq
    UNION ALL
    SELECT court_number, reservation_date, end_s, next_s, 'Beschikbaar', 'Niet geboekt', NULL
    FROM seq WHERE next_s IS NOT NULL AND end_s < next_s
    UNION ALL
    SELECT court_number, reservation_date, 28800, start_s, 'Beschikbaar', 'Club niet open', NULL
    FROM seq WHERE pos = 1 AND start_s > 28800
    UNION ALL
    SELECT court_number, reservation_date, end_s, 82800, 'Beschikbaar', 'Club niet open', NULL
    FROM seq WHERE rpos = 1 AND end_s < 82800
    UNION ALL
    SELECT g.court_number, g.reservation_date, 28800, 82800, 'Beschikbaar', 'Niet geboekt', NULL
    FROM grid g WHERE NOT EXISTS (
        SELECT 1 FROM survivors s
        WHERE s.court_number = g.court_number AND s.reservation_date = g.reservation_date)
    UNION ALL
    SELECT court_number, reservation_date, 0, 28800, 'Gesloten', 'Club niet open', NULL FROM grid
    UNION ALL
    SELECT court_number, reservation_date, 82800, 86400, 'Gesloten', 'Club niet open', NULL FROM grid
),
slots AS (
    SELECT
        CAST(court_number AS VARCHAR) || '_' || strftime(reservation_date, '%Y-%m-%d') || '_' || {_fmt('s')}
            AS slot_key,
        id AS reservation_id,
        court_number,
        reservation_date,
        {_fmt('s')} AS start_time,
        {_fmt('e')} AS end_time,
        t AS reservation_type,
        x AS event_description,
        CAST((e - s) // 60 AS INTEGER) AS duration_in_mins,
        {_WINTER} AS is_winter_break,
        s AS start_s
    FROM raw_slots
)"""

DAILY = f"""{SLOTS},
daily AS (
    SELECT
        CAST(court_number AS VARCHAR) || '_' || strftime(reservation_date, '%Y-%m-%d') AS daily_court_key,
        court_number, reservation_date,
        CAST(count_if(reservation_type = 'Gereserveerd') AS BIGINT) AS booked_slots,
        CAST(count_if(reservation_type = 'Beschikbaar') AS BIGINT) AS available_slots,
        CAST(count_if(reservation_type IN ('Gereserveerd', 'Beschikbaar')) AS BIGINT) AS total_playable_slots,
        CAST(coalesce(sum(CASE WHEN reservation_type = 'Gereserveerd' THEN duration_in_mins END), 0) AS BIGINT)
            AS booked_minutes,
        CAST(coalesce(sum(CASE WHEN reservation_type IN ('Gereserveerd', 'Beschikbaar') THEN duration_in_mins END), 0)
            AS BIGINT) AS available_minutes
    FROM slots WHERE NOT is_winter_break
    GROUP BY court_number, reservation_date
)"""

WEATHER = """
wstaged AS (
    SELECT
        CASE WHEN regexp_matches(trim(datetime), '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}')
             THEN try_cast(trim(datetime) AS TIMESTAMP) END AS datetime,
        temp AS temperature, feelslike AS thermal_sensation, humidity, precip AS precipitation, snow,
        windgust AS wind_gust, windspeed AS wind_speed, solarenergy AS solar_energy
    FROM weather_data
),
wranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY datetime ORDER BY temperature NULLS LAST,
        thermal_sensation NULLS LAST, humidity NULLS LAST, precipitation NULLS LAST, snow NULLS LAST,
        wind_gust NULLS LAST, wind_speed NULLS LAST, solar_energy NULLS LAST) AS rn
    FROM wstaged
),
weather AS (
    SELECT datetime, temperature, thermal_sensation, humidity, precipitation, snow, wind_gust, wind_speed,
        solar_energy,
        (temperature BETWEEN 10 AND 35) AND precipitation = 0 AND wind_speed <= 20 AS ideal_weather
    FROM wranked WHERE rn = 1
)"""

HOURLY = f"""{SLOTS},
{WEATHER},
hourly_counts AS (
    SELECT reservation_date, CAST(start_s // 3600 AS INTEGER) AS start_hour, court_number,
        CAST(count_if(reservation_type = 'Gereserveerd') AS BIGINT) AS booked_slots,
        CAST(count_if(reservation_type = 'Beschikbaar') AS BIGINT) AS available_slots
    FROM slots
    WHERE NOT is_winter_break AND reservation_type IS NOT NULL AND reservation_type <> 'Gesloten'
    GROUP BY ALL
),
hourly AS (
    SELECT h.reservation_date, h.start_hour, h.court_number, h.booked_slots, h.available_slots,
        {pct('h.booked_slots', 'h.booked_slots + h.available_slots')} AS utilization_pct,
        w.temperature, w.precipitation, w.wind_speed, w.ideal_weather
    FROM hourly_counts h
    LEFT JOIN weather w
      ON w.datetime = CAST(h.reservation_date AS TIMESTAMP) + to_hours(h.start_hour)
)"""

MEMBERS = """
mstaged AS (
    SELECT
        CAST(clublidnummer AS BIGINT) AS member_id,
        postcode AS post_code,
        woonplaats, land,
        labels, rollen AS roll,
        CASE lower(trim(clublid)) WHEN 'ja' THEN TRUE WHEN 'nee' THEN FALSE END AS is_club_member,
        CASE lower(trim(bondslid)) WHEN 'ja' THEN TRUE WHEN 'nee' THEN FALSE END AS is_knltb_member,
        geslacht AS gender,
        actieve_lidmaatschap_pen AS current_type_of_membership,
        CAST(try_strptime(actieve_lidmaatschap_pen_datum, '%d/%m/%Y') AS DATE) AS current_membership_start_date,
        inactieve_lidmaatschap_pen AS inactive_type_of_membership,
        CAST(try_strptime(inactieve_lidmaatschap_pen_datum, '%d/%m/%Y') AS DATE) AS former_membership_start_date,
        actieve_product_en AS active_products,
        CAST(try_strptime(actieve_product_en_datum, '%d/%m/%Y') AS DATE) AS active_product_date,
        inactieve_product_en AS inactive_products,
        CAST(try_strptime(inactieve_product_en_datum, '%d/%m/%Y') AS DATE) AS inactive_products_date,
        opzegreden AS reasons_for_cancellation,
        opzegreden_opmerking AS reasons_for_cancellation_comment,
        CAST(try_strptime(clubapp_login, '%d/%m/%Y') AS DATE) AS club_app_login_date,
        CAST(dienstenpunten_dit_seizoen AS INTEGER) AS services_current_year,
        CAST(round(tennis_speelsterkte_enkel) AS INTEGER) AS singles_level,
        CAST(round(tennis_speelsterkte_dubbel) AS INTEGER) AS doubles_level,
        CAST(round(padel_speelsterkte) AS INTEGER) AS padel_level,
        try_cast(tennis_rating_enkel AS DOUBLE) AS ranking_singles,
        try_cast(tennis_rating_dubbel AS DOUBLE) AS ranking_doubles,
        try_cast(padel_rating AS DOUBLE) AS ranking_padel,
        keuze_lidmaatschap AS choice_of_membership,
        vrijwilligers AS volunteer_type,
        CAST(strptime(geboortedatum, '%d/%m/%Y') AS DATE) AS birth_date,
        CAST(strptime(lid_sinds, '%d/%m/%Y') AS DATE) AS member_since
    FROM club_members
),
mranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY member_since DESC NULLS LAST,
        post_code NULLS LAST, woonplaats NULLS LAST, land NULLS LAST, labels NULLS LAST, roll NULLS LAST,
        is_club_member NULLS LAST, is_knltb_member NULLS LAST, gender NULLS LAST,
        current_type_of_membership NULLS LAST, current_membership_start_date NULLS LAST,
        inactive_type_of_membership NULLS LAST, former_membership_start_date NULLS LAST,
        active_products NULLS LAST, active_product_date NULLS LAST, inactive_products NULLS LAST,
        inactive_products_date NULLS LAST, reasons_for_cancellation NULLS LAST,
        reasons_for_cancellation_comment NULLS LAST, club_app_login_date NULLS LAST,
        services_current_year NULLS LAST, singles_level NULLS LAST, doubles_level NULLS LAST,
        padel_level NULLS LAST, ranking_singles NULLS LAST, ranking_doubles NULLS LAST,
        ranking_padel NULLS LAST, choice_of_membership NULLS LAST, volunteer_type NULLS LAST,
        birth_date NULLS LAST) AS rn
    FROM mstaged
),
members AS (
    SELECT *,
        CAST(2024 - year(birth_date) AS INTEGER) AS age,
        CAST(floor((2024 - year(birth_date)) / 10) * 10 AS INTEGER) AS age_group,
        CAST(12 * (2024 - year(member_since)) + 6 - month(member_since) AS INTEGER) AS membership_length_in_months
    FROM mranked WHERE rn = 1
)"""


def _with(ctes: str, body: str) -> str:
    body = body.strip()
    sep = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH {ctes.strip()}{sep}{body}\n"


# --- Occupancy ------------------------------------------------------------------------------

STAGE_RESERVATIONS_SQL = _with(
    STAGED_BOOKINGS,
    """SELECT reservation_date, start_time, end_time, duration_in_hours, court_number, player_1, player_2,
       player_3, player_4, member_id, reservation_type, event_description FROM staged""",
)

BUILD_FCT_RESERVATIONS_SQL = _with(
    RESERVATIONS,
    """SELECT reservation_id, reservation_date, reservation_start, reservation_end, start_time, end_time,
       court_number, reservation_type, event_description, duration_in_mins FROM res""",
)

ENFORCE_PUBLISHED_CONTRACT_SQL = BUILD_FCT_RESERVATIONS_SQL

COURT_SURVIVING_BOOKINGS_SQL = _with(
    SURVIVORS,
    """SELECT reservation_id, court_number, reservation_date, start_time, end_time, reservation_type,
       event_description FROM survivors""",
)

BOOKING_CONFLICTS_SQL = _with(
    SURVIVORS,
    f"""SELECT b.reservation_id, b.court_number, b.reservation_date, b.start_time, b.end_time, b.reservation_type,
       {_fmt('(SELECT max(e.end_s) FROM in_hours e WHERE e.court_number = b.court_number '
             'AND e.reservation_date = b.reservation_date AND e.start_s < b.start_s)')} AS blocking_end
    FROM in_hours b
    WHERE b.reservation_id NOT IN (SELECT reservation_id FROM survivors)""",
)

COURT_DATE_GRID_SQL = _with(
    STAGED_BOOKINGS + "," + GRID,
    f"SELECT court_number, reservation_date, {_WINTER} AS is_winter_break FROM grid",
)

BUILD_FCT_COURT_USAGE_SQL = _with(
    SLOTS,
    """SELECT slot_key, reservation_id, court_number, reservation_date, start_time, end_time, reservation_type,
       event_description, duration_in_mins, is_winter_break FROM slots""",
)

BUILD_FCT_DAILY_COURT_STATS_SQL = _with(
    DAILY,
    f"""SELECT daily_court_key, court_number, reservation_date, booked_slots, available_slots,
       total_playable_slots, booked_minutes, available_minutes,
       {pct('booked_slots', 'total_playable_slots')} AS utilization_pct FROM daily""",
)

MONTHLY_COURT_UTILIZATION_SQL = _with(
    DAILY,
    f"""SELECT court_number, strftime(reservation_date, '%Y-%m') AS month,
       CAST(sum(booked_slots) AS BIGINT) AS booked_slots,
       CAST(sum(total_playable_slots) AS BIGINT) AS total_playable_slots,
       CAST(sum(booked_minutes) AS BIGINT) AS booked_minutes,
       {pct('sum(booked_slots)', 'sum(total_playable_slots)')} AS utilization_pct
    FROM daily GROUP BY 1, 2""",
)

MINUTE_WEIGHTED_DAILY_UTILIZATION_SQL = _with(
    DAILY,
    f"""SELECT court_number, reservation_date, booked_minutes, available_minutes AS playable_minutes,
       {pct('booked_minutes', 'available_minutes')} AS utilization_pct FROM daily""",
)

COURT_TYPE_MIX_SQL = _with(
    SLOTS,
    """SELECT court_number, reservation_type, CAST(count(*) AS BIGINT) AS slots,
       CAST(sum(duration_in_mins) AS BIGINT) AS minutes FROM slots GROUP BY 1, 2""",
)

COURT_GAP_FRAGMENTATION_SQL = _with(
    SLOTS,
    """SELECT court_number, strftime(reservation_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS gaps,
       CAST(sum(duration_in_mins) AS BIGINT) AS gap_minutes,
       CAST(count_if(duration_in_mins < 60) AS BIGINT) AS short_gaps,
       avg(duration_in_mins) AS avg_gap_minutes
    FROM slots
    WHERE NOT is_winter_break AND reservation_type = 'Beschikbaar'
      AND start_time <> '08:00:00' AND end_time <> '23:00:00'
    GROUP BY 1, 2""",
)

BUILD_FCT_HOURLY_WEATHER_USAGE_SQL = _with(HOURLY, "SELECT * FROM hourly")

PEAK_COURTS_IN_USE_SQL = _with(
    SURVIVORS,
    """booked AS (SELECT * FROM survivors WHERE reservation_type = 'Gereserveerd'),
parts AS (
    SELECT reservation_date, CAST(h AS INTEGER) AS hour, greatest(start_s, h * 3600) AS moment
    FROM booked, range(0, 24) t(h) WHERE start_s < (h + 1) * 3600 AND end_s > h * 3600
),
counted AS (
    SELECT p.reservation_date, p.hour, p.moment, count(DISTINCT b.court_number) AS courts
    FROM (SELECT DISTINCT * FROM parts) p JOIN booked b
      ON b.reservation_date = p.reservation_date AND b.start_s <= p.moment AND b.end_s > p.moment
    GROUP BY ALL
)
SELECT reservation_date, hour, CAST(courts AS BIGINT) AS peak_courts, """ + _fmt("moment") + """ AS peak_start FROM counted
QUALIFY row_number() OVER (PARTITION BY reservation_date, hour ORDER BY courts DESC, moment) = 1""",
)


def _latest(measure: str, value: str) -> str:
    return f"(SELECT max_by({value}, datetime) FROM weather w WHERE w.{measure} IS NOT NULL AND w.datetime <= h.moment)"


USAGE_WITH_LATEST_WEATHER_SQL = _with(
    HOURLY,
    f"""hours AS (
    SELECT DISTINCT reservation_date, start_hour, CAST(reservation_date AS TIMESTAMP) + to_hours(start_hour) AS moment FROM hourly_counts
),
known AS (
    SELECT reservation_date, start_hour, {_latest('temperature', 'temperature')} AS temperature,
        {_latest('precipitation', 'precipitation')} AS precipitation, {_latest('wind_speed', 'wind_speed')} AS wind_speed,
        least({_latest('temperature', 'datetime')}, {_latest('precipitation', 'datetime')},
              {_latest('wind_speed', 'datetime')}) AS oldest_reading
    FROM hours h
)
SELECT reservation_date, start_hour, court_number, booked_slots, available_slots, temperature, precipitation, wind_speed,
    (temperature BETWEEN 10 AND 35) AND precipitation = 0 AND wind_speed <= 20 AS ideal_weather, oldest_reading
FROM hourly_counts JOIN known USING (reservation_date, start_hour)""",
)

UTILIZATION_BY_WEATHER_SQL = _with(
    HOURLY,
    f"""SELECT ideal_weather, CAST(count(*) AS BIGINT) AS court_hours,
       CAST(sum(booked_slots) AS BIGINT) AS booked_slots, CAST(sum(available_slots) AS BIGINT) AS available_slots,
       {pct('sum(booked_slots)', 'sum(booked_slots) + sum(available_slots)')} AS utilization_pct
    FROM hourly GROUP BY 1""",
)

PEAK_HOURS_BY_WEEKDAY_SQL = _with(
    HOURLY,
    f"""SELECT CAST(dayofweek(reservation_date) AS INTEGER) AS day_of_week, start_hour,
       CAST(sum(booked_slots) AS BIGINT) AS booked_slots, CAST(sum(available_slots) AS BIGINT) AS available_slots,
       {pct('sum(booked_slots)', 'sum(booked_slots) + sum(available_slots)')} AS utilization_pct
    FROM hourly GROUP BY 1, 2""",
)

BUILD_FCT_WEATHER_SQL = _with(WEATHER, "SELECT * FROM weather")

DAILY_WEATHER_SUMMARY_SQL = _with(
    WEATHER,
    """SELECT CAST(datetime AS DATE) AS weather_date, CAST(count(*) AS BIGINT) AS hours,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       sum(precipitation) AS total_precipitation, CAST(count_if(ideal_weather) AS BIGINT) AS ideal_hours
    FROM weather WHERE datetime IS NOT NULL GROUP BY 1""",
)

STAGE_WEATHER_SQL = """
SELECT
    CASE WHEN regexp_matches(trim(datetime), '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}')
         THEN try_cast(trim(datetime) AS TIMESTAMP) END AS datetime,
    temp AS temperature, feelslike AS thermal_sensation, precip AS precipitation, windgust AS wind_gust,
    windspeed AS wind_speed, solarenergy AS solar_energy,
    CAST(round(precipprob) AS INTEGER) AS precipitation_probability,
    CAST(round(severerisk) AS INTEGER) AS severe_risk
FROM weather_data
"""

PRECIPITATION_ALERTS_SQL = """
SELECT
    CASE WHEN regexp_matches(trim(datetime), '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}')
         THEN try_cast(trim(datetime) AS TIMESTAMP) END AS datetime,
    precip AS precipitation
FROM weather_data WHERE precip > 2
"""

AUDIT_DAY_COVERAGE_SQL = _with(
    SLOTS,
    """SELECT court_number, reservation_date, CAST(sum(duration_in_mins) AS BIGINT) AS total_minutes
    FROM slots GROUP BY 1, 2 HAVING sum(duration_in_mins) <> 1440""",
)

AUDIT_BALANCED_PANEL_SQL = _with(
    SLOTS,
    """SELECT court_number, CAST(count(DISTINCT reservation_date) AS BIGINT) AS court_days,
       CAST((SELECT count(DISTINCT reservation_date) FROM slots) AS BIGINT) AS all_days
    FROM slots GROUP BY 1
    HAVING count(DISTINCT reservation_date) <> (SELECT count(DISTINCT reservation_date) FROM slots)""",
)

AUDIT_NO_FUTURE_BOOKINGS_SQL = _with(
    RESERVATIONS, "SELECT reservation_id, reservation_date FROM res WHERE reservation_date > DATE '2024-06-30'"
)

AUDIT_COURT_RANGE_SQL = _with(
    STAGED_BOOKINGS,
    "SELECT court_number, reservation_date, start_time FROM staged WHERE court_number < 1 OR court_number > 5",
)

AUDIT_UNIQUE_COMBINATION_SQL = _with(
    HOURLY,
    """SELECT 'fct_hourly_weather_usage' AS check_name,
       coalesce(CAST(reservation_date AS VARCHAR), 'NULL') || '|' || coalesce(CAST(start_hour AS VARCHAR), 'NULL')
       || '|' || coalesce(CAST(court_number AS VARCHAR), 'NULL') AS combination, CAST(count(*) AS BIGINT) AS occurrences
    FROM hourly GROUP BY reservation_date, start_hour, court_number HAVING count(*) > 1
    UNION ALL
    SELECT 'fct_court_usage', coalesce(CAST(court_number AS VARCHAR), 'NULL') || '|'
       || coalesce(CAST(reservation_date AS VARCHAR), 'NULL') || '|' || coalesce(start_time, 'NULL'),
       CAST(count(*) AS BIGINT)
    FROM slots GROUP BY court_number, reservation_date, start_time HAVING count(*) > 1""",
)

GREEDY_NONOVERLAP_BOOKINGS_SQL = _with(
    RESERVATIONS,
    """in_hours AS (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY court_number, reservation_date ORDER BY start_s) AS k
        FROM res WHERE start_s >= 28800 AND end_s <= 82800 AND end_s > start_s
    ),
    walk AS (
        SELECT court_number, reservation_date, k, end_s AS last_end, reservation_id
        FROM in_hours WHERE k = 1
        UNION ALL
        SELECT n.court_number, n.reservation_date, n.k,
               CASE WHEN n.start_s >= w.last_end THEN n.end_s ELSE w.last_end END,
               CASE WHEN n.start_s >= w.last_end THEN n.reservation_id END
        FROM walk w JOIN in_hours n
          ON n.court_number = w.court_number AND n.reservation_date = w.reservation_date AND n.k = w.k + 1
    )
    SELECT i.reservation_id, i.court_number, i.reservation_date, i.start_time, i.end_time, i.reservation_type
    FROM in_hours i WHERE i.reservation_id IN (SELECT reservation_id FROM walk WHERE reservation_id IS NOT NULL)""",
).replace("WITH ", "WITH RECURSIVE ", 1)

LESSON_BOOKING_CLASHES_SQL = _with(
    SURVIVORS,
    """les AS (
        SELECT lesson_id, CAST(nullif(regexp_extract(court_id, '(\\d+)$', 1), '') AS BIGINT) AS court_number,
               lesson_date,
               hour(try_cast(start_time AS TIME)) * 3600 + minute(try_cast(start_time AS TIME)) * 60
                 + second(try_cast(start_time AS TIME)) AS ls,
               CAST(duration_minutes AS INTEGER) AS dur
        FROM lessons
    )
    SELECT l.lesson_id, s.reservation_id, l.court_number, l.lesson_date,
           printf('%02d:%02d:%02d', l.ls // 3600, (l.ls % 3600) // 60, l.ls % 60) AS lesson_start,
           s.start_time AS booking_start,
           CAST((least(l.ls + l.dur * 60, s.end_s) - greatest(l.ls, s.start_s)) // 60 AS INTEGER) AS overlap_minutes
    FROM les l JOIN survivors s
      ON s.court_number = l.court_number AND s.reservation_date = l.lesson_date
     AND l.ls < s.end_s AND s.start_s < l.ls + l.dur * 60
    WHERE l.court_number IS NOT NULL AND l.lesson_date IS NOT NULL AND l.ls IS NOT NULL AND l.dur IS NOT NULL""",
)

DUPLICATE_BOOKING_REPORT_SQL = _with(
    STAGED_BOOKINGS,
    """raw AS (
        SELECT *, CAST(regexp_extract(banen, '(\\d+)$', 1) AS BIGINT) AS c, CAST(startdatum AS DATE) AS d
        FROM court_usage
    ),
    per_day AS (
        SELECT court_number, reservation_date, count(*) AS raw_rows, count(start_time) AS timed,
               count(DISTINCT start_time) AS starts FROM staged GROUP BY 1, 2
    ),
    distinct_rows AS (
        SELECT c, d, count(*) AS n FROM (SELECT DISTINCT * FROM raw) GROUP BY 1, 2
    )
    SELECT p.court_number, p.reservation_date, CAST(p.raw_rows AS BIGINT) AS raw_rows,
           CAST(p.raw_rows - r.n AS BIGINT) AS exact_repeats, CAST(p.raw_rows - p.starts AS BIGINT) AS shared_starts
    FROM per_day p JOIN distinct_rows r ON r.c = p.court_number AND r.d = p.reservation_date
    WHERE p.raw_rows - r.n > 0 OR p.timed > p.starts""",
)

BOOKING_CANCELLATION_RATE_SQL = f"""
SELECT strftime(CAST(startdatum AS DATE), '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(annulering) AS BIGINT) AS cancelled, {pct('count(annulering)', 'count(*)')} AS cancel_pct
FROM court_usage GROUP BY 1
"""

BOOKING_LEAD_TIME_SQL = """
SELECT strftime(CAST(startdatum AS DATE), '%Y-%m') AS month, boekingsbron, CAST(count(*) AS BIGINT) AS rows,
       avg(date_diff('day', CAST(try_strptime(reserveringsdatum, '%Y-%m-%d %H:%M') AS DATE),
                     CAST(startdatum AS DATE))) AS avg_lead_days
FROM court_usage GROUP BY 1, 2
"""

MONTHLY_ACTIVE_BOOKERS_APPROX_SQL = _with(
    STAGED_BOOKINGS,
    """SELECT strftime(reservation_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(DISTINCT member_id) AS DOUBLE) AS active_members FROM staged GROUP BY 1""",
)

NORMALIZE_DESCRIPTION_TEXT_SQL = """
SELECT raw_value, lower(regexp_replace(regexp_replace(raw_value, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'),
       '[ \\t\\n\\r\\f\\v]+', ' ', 'g')) AS description_clean
FROM (SELECT DISTINCT beschrijving AS raw_value FROM court_usage)
"""

# --- Members, dimensions and facts ----------------------------------------------------------

PLACE_NAME_UDF_FREE = """
CASE
  WHEN {c} IS NULL THEN NULL
  WHEN {c} <> upper({c}) THEN {c}
  ELSE regexp_replace(
         CASE WHEN regexp_matches({c}, '(^|[ \\-])[[:alpha:]]{{2}}$')
              THEN left({titled}, length({c}) - 2) || right({c}, 2)
              ELSE {titled}
         END, '^Ij', 'IJ')
END"""

# Words keep their trailing space or hyphen: split after each delimiter, title-case, join.
_TITLED = (
    "list_reduce(list_transform(string_split(replace(replace({c}, ' ', ' ' || chr(1)), '-', '-' || chr(1)), chr(1)),"
    " lambda p: upper(left(p, 1)) || lower(substr(p, 2))), lambda a, b: a || b)"
)


def place_name_sql(col: str) -> str:
    return PLACE_NAME_UDF_FREE.format(c=col, titled=_TITLED.format(c=col))


NORMALIZE_PLACE_NAMES_SQL = f"""
SELECT raw_value, {place_name_sql('raw_value')} AS normalized
FROM (SELECT DISTINCT woonplaats AS raw_value FROM club_members WHERE woonplaats IS NOT NULL)
"""

STAGE_CLUB_MEMBERS_SQL = _with(
    MEMBERS,
    f"""SELECT member_id, {place_name_sql('woonplaats')} AS city, is_knltb_member, current_membership_start_date,
       club_app_login_date, singles_level, ranking_singles, services_current_year, member_since FROM mstaged""",
)

BUILD_DIM_MEMBERS_SQL = _with(
    MEMBERS,
    f"""SELECT member_id, {place_name_sql('woonplaats')} AS city, {place_name_sql('land')} AS country,
       is_club_member, gender, current_type_of_membership, birth_date, member_since, age, age_group,
       membership_length_in_months FROM members""",
)

MEMBER_COHORT_CHURN_SQL = _with(
    MEMBERS,
    f"""SELECT CAST(year(member_since) AS INTEGER) AS cohort, CAST(count(*) AS BIGINT) AS members,
       CAST(count(reasons_for_cancellation) AS BIGINT) AS cancelled,
       {pct('count(reasons_for_cancellation)', 'count(*)')} AS churn_pct
    FROM members GROUP BY 1""",
)

COACHES = """
coaches_ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY coach_id ORDER BY hire_date NULLS LAST, first_name NULLS LAST,
        last_name NULLS LAST, email NULLS LAST, phone NULLS LAST, specialty NULLS LAST,
        certification_level NULLS LAST, hourly_rate NULLS LAST, is_active NULLS LAST) AS rn
    FROM coaches
),
dim_coaches AS (
    SELECT coach_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email, phone, hire_date,
        CAST(2024 - year(hire_date) AS INTEGER) AS years_at_club, specialty, certification_level, hourly_rate,
        is_active
    FROM coaches_ranked WHERE rn = 1
)"""

BUILD_DIM_COACHES_SQL = _with(
    COACHES,
    "SELECT coach_id, full_name, hire_date, years_at_club, specialty, hourly_rate, is_active FROM dim_coaches",
)

PRODUCTS = """
products_ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY name NULLS LAST, category NULLS LAST,
        brand NULLS LAST, unit_price NULLS LAST, is_rentable NULLS LAST, rental_fee NULLS LAST,
        stock_quantity NULLS LAST) AS rn
    FROM products
),
dim_products AS (
    SELECT product_id, name AS product_name, category, brand, unit_price, is_rentable, rental_fee,
        CAST(stock_quantity AS INTEGER) AS stock_quantity, category = 'Services' AS is_service,
        stock_quantity > 0 AS is_in_stock
    FROM products_ranked WHERE rn = 1
)"""

BUILD_DIM_PRODUCTS_SQL = _with(PRODUCTS, "SELECT * FROM dim_products")

TOURNAMENTS = """
tournaments_ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY tournament_id ORDER BY start_date NULLS LAST, name NULLS LAST,
        end_date NULLS LAST, category NULLS LAST, entry_fee NULLS LAST, max_participants NULLS LAST,
        season_year NULLS LAST) AS rn
    FROM tournaments
),
dim_tournaments AS (
    SELECT tournament_id, name AS tournament_name, start_date, end_date,
        CAST(date_diff('day', start_date, end_date) + 1 AS INTEGER) AS duration_days,
        end_date > start_date AS is_multi_day, category, entry_fee,
        CAST(max_participants AS INTEGER) AS max_participants, CAST(season_year AS INTEGER) AS season_year
    FROM tournaments_ranked WHERE rn = 1
)"""

BUILD_DIM_TOURNAMENTS_SQL = _with(TOURNAMENTS, "SELECT * FROM dim_tournaments")

_PROFILE_JOIN = "LEFT JOIN members m ON CAST(m.member_id AS VARCHAR) = {fact}.member_id"

BUILD_FCT_INVOICES_SQL = _with(
    MEMBERS,
    """SELECT i.invoice_id, i.member_id, m.gender, m.age_group, m.city_n AS city, m.current_type_of_membership,
       i.invoice_date, i.due_date, i.paid_date, CAST(date_diff('day', i.invoice_date, i.paid_date) AS INTEGER)
       AS days_to_pay, i.total_amount, i.status, i.status = 'Paid' AS is_paid, i.status = 'Overdue' AS is_overdue,
       i.payment_method
    FROM invoices i LEFT JOIN (SELECT *, """ + place_name_sql("woonplaats") + """ AS city_n FROM members) m
      ON CAST(m.member_id AS VARCHAR) = i.member_id""",
)

BUILD_FCT_INVOICE_LINE_ITEMS_SQL = """
SELECT l.line_item_id, l.invoice_id, i.invoice_date, i.member_id, l.category, l.description,
       CAST(l.quantity AS INTEGER) AS quantity, l.unit_amount, l.line_amount
FROM invoice_line_items l LEFT JOIN invoices i ON i.invoice_id = l.invoice_id
"""

BUILD_FCT_LESSONS_SQL = _with(
    MEMBERS + "," + COACHES,
    """SELECT l.lesson_id, l.lesson_date, l.start_time, CAST(hour(try_cast(l.start_time AS TIME)) AS INTEGER)
       AS start_hour, CAST(dayofweek(l.lesson_date) AS INTEGER) AS day_of_week,
       left(dayname(l.lesson_date), 3) AS day_of_week_name, dayofweek(l.lesson_date) IN (0, 6) AS is_weekend,
       CAST(l.duration_minutes AS INTEGER) AS duration_minutes, l.level AS skill_level, l.price, l.status,
       l.status = 'Cancelled' AS is_cancelled,
       CAST(nullif(regexp_extract(l.court_id, '(\\d+)$', 1), '') AS BIGINT) AS court_number, l.coach_id,
       c.full_name AS coach_name, l.member_id, m.gender, m.age_group, m.city_n AS city
    FROM lessons l
    LEFT JOIN dim_coaches c ON c.coach_id = l.coach_id
    LEFT JOIN (SELECT *, """ + place_name_sql("woonplaats") + """ AS city_n FROM members) m
      ON CAST(m.member_id AS VARCHAR) = l.member_id""",
)

BUILD_FCT_MATCHES_SQL = _with(
    TOURNAMENTS,
    """SELECT x.match_id, x.tournament_id, t.tournament_name, t.category AS tournament_category, t.season_year,
       x.round_name, x.match_date, x.start_time, CAST(x.duration_minutes AS INTEGER) AS duration_minutes,
       x.court_id, CAST(nullif(regexp_extract(x.court_id, '(\\d+)$', 1), '') AS BIGINT) AS court_number,
       x.player1_member_id, x.player2_member_id, x.winner_member_id,
       x.winner_member_id = x.player1_member_id AS winner_is_player1, x.score,
       CAST(length(x.score) - length(replace(x.score, ',', '')) + 1 AS INTEGER) AS sets_played
    FROM matches x LEFT JOIN dim_tournaments t ON t.tournament_id = x.tournament_id""",
)

BUILD_FCT_SALES_TRANSACTIONS_SQL = _with(
    MEMBERS + "," + PRODUCTS,
    """SELECT s.transaction_id, s.transaction_date, s.member_id, m.gender, m.age_group, m.city_n AS city,
       s.product_id, p.product_name, p.category AS product_category, p.brand AS product_brand,
       CAST(s.quantity AS INTEGER) AS quantity, s.unit_price, s.discount_pct,
       CAST(round(CAST(s.quantity AS DECIMAL(6,0)) * s.unit_price, 2) AS DECIMAL(14,2)) AS gross_amount,
       s.total_amount AS net_amount
    FROM sales_transactions s
    LEFT JOIN dim_products p ON p.product_id = s.product_id
    LEFT JOIN (SELECT *, """ + place_name_sql("woonplaats") + """ AS city_n FROM members) m
      ON CAST(m.member_id AS VARCHAR) = s.member_id""",
)

RENTALS = """
rentals AS (
    SELECT r.rental_id, r.member_id, m.gender, m.age_group, m.city_n AS city, r.product_id, p.product_name,
        p.category AS product_category, r.rental_date, r.return_date,
        CAST(date_diff('day', r.rental_date, r.return_date) AS INTEGER) AS rental_duration_days,
        r.rental_fee, r.late_fee, CAST(r.rental_fee + r.late_fee AS DECIMAL(7,2)) AS total_fee, r.was_returned
    FROM equipment_rentals r
    LEFT JOIN dim_products p ON p.product_id = r.product_id
    LEFT JOIN (SELECT *, """ + place_name_sql("woonplaats") + """ AS city_n FROM members) m
      ON CAST(m.member_id AS VARCHAR) = r.member_id
)"""

BUILD_FCT_EQUIPMENT_RENTALS_SQL = _with(MEMBERS + "," + PRODUCTS + "," + RENTALS, "SELECT * FROM rentals")

OPEN_RENTALS_SQL = _with(
    MEMBERS + "," + PRODUCTS + "," + RENTALS,
    """SELECT rental_id, member_id, product_id, product_name, rental_date,
       CAST(date_diff('day', rental_date, DATE '2024-06-30') AS INTEGER) AS days_out
    FROM rentals WHERE rental_date <= DATE '2024-06-30'
      AND (was_returned IS NOT TRUE OR return_date IS NULL)""",
)

OVERDUE_INVOICE_AGING_SQL = """
SELECT invoice_id, member_id, due_date, total_amount,
       CAST(date_diff('day', due_date, DATE '2024-06-30') AS INTEGER) AS days_overdue,
       CASE WHEN date_diff('day', due_date, DATE '2024-06-30') <= 30 THEN '1-30'
            WHEN date_diff('day', due_date, DATE '2024-06-30') <= 60 THEN '31-60'
            WHEN date_diff('day', due_date, DATE '2024-06-30') <= 90 THEN '61-90' ELSE '90+' END AS bucket
FROM invoices
WHERE paid_date IS NULL AND status IS DISTINCT FROM 'Cancelled' AND due_date IS NOT NULL
  AND due_date < DATE '2024-06-30'
"""

INVOICE_LINE_RECONCILIATION_SQL = """
SELECT i.invoice_id, i.total_amount,
       CAST(coalesce((SELECT sum(l.line_amount) FROM invoice_line_items l WHERE l.invoice_id = i.invoice_id), 0)
            AS DECIMAL(20,2)) AS lines_total,
       CAST(i.total_amount - coalesce((SELECT sum(l.line_amount) FROM invoice_line_items l
            WHERE l.invoice_id = i.invoice_id), 0) AS DECIMAL(21,2)) AS difference,
       CAST((SELECT count(*) FROM invoice_line_items l WHERE l.invoice_id = i.invoice_id) AS BIGINT) AS line_rows
FROM invoices i
WHERE i.total_amount IS NULL OR i.total_amount <> coalesce((SELECT sum(l.line_amount) FROM invoice_line_items l
      WHERE l.invoice_id = i.invoice_id), 0)
"""

EVENTS = """
events AS (
    SELECT r.reservation_id, r.reservation_date, r.court_number, r.start_time, r.end_time, r.duration_in_mins,
        CAST(dayofweek(r.reservation_date) AS INTEGER) AS day_of_week,
        left(dayname(r.reservation_date), 3) AS day_of_week_name, CAST(r.start_s // 3600 AS INTEGER) AS start_hour,
        m.member_id, m.gender, m.age_group, m.city_n AS city, m.current_type_of_membership, m.is_club_member,
        m.is_knltb_member
    FROM res r LEFT JOIN (SELECT *, """ + place_name_sql("woonplaats") + """ AS city_n FROM members) m
      ON m.member_id = r.member_id
    WHERE r.reservation_type = 'Gereserveerd'
)"""

BUILD_FCT_RESERVATION_EVENTS_SQL = _with(RESERVATIONS + "," + MEMBERS + "," + EVENTS, "SELECT * FROM events")

BUILD_BRIDGE_MEMBER_RESERVATIONS_SQL = _with(
    RESERVATIONS,
    """SELECT reservation_id, member_id FROM res
    WHERE member_id IN (SELECT CAST(clublidnummer AS BIGINT) FROM club_members)""",
)

MEMBER_SEGMENT_ACTIVITY_SQL = _with(
    RESERVATIONS + "," + MEMBERS + "," + EVENTS,
    """SELECT age_group, gender, current_type_of_membership, CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(DISTINCT member_id) AS BIGINT) AS members, CAST(sum(duration_in_mins) AS BIGINT) AS minutes
    FROM events GROUP BY 1, 2, 3""",
)

DISTINCT_BOOKERS_ANY_PERIOD_SQL = _with(
    RESERVATIONS + "," + MEMBERS + "," + EVENTS,
    """months AS (SELECT strftime(m, '%Y-%m') AS month FROM range(DATE '2022-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) t(m))
SELECT f.month AS first_month, l.month AS last_month, age_group, gender, current_type_of_membership,
       CAST(count(DISTINCT member_id) AS BIGINT) AS members, CAST(count(*) AS BIGINT) AS bookings
FROM months f JOIN months l ON f.month <= l.month
JOIN events e ON strftime(e.reservation_date, '%Y-%m') BETWEEN f.month AND l.month
WHERE member_id IS NOT NULL GROUP BY ALL""",
)

MEMBER_BOOKING_FREQUENCY_SQL = _with(
    RESERVATIONS + "," + MEMBERS + "," + EVENTS,
    """SELECT member_id, CAST(count(*) AS BIGINT) AS bookings, CAST(sum(duration_in_mins) AS BIGINT) AS minutes,
       min(reservation_date) AS first_date, max(reservation_date) AS last_date,
       CAST(count(DISTINCT strftime(reservation_date, '%Y-%m')) AS BIGINT) AS active_months
    FROM events WHERE member_id IS NOT NULL GROUP BY 1""",
)

COACH_LESSON_SUMMARY_SQL = _with(
    COACHES,
    """SELECT l.coach_id, c.full_name AS coach_name, CAST(count(*) AS BIGINT) AS lessons,
       CAST(count_if(l.status = 'Cancelled') AS BIGINT) AS cancelled,
       CAST(coalesce(sum(CASE WHEN l.status <> 'Cancelled' THEN l.price END), 0) AS DECIMAL(17,2)) AS revenue,
       CAST(count(DISTINCT l.member_id) AS BIGINT) AS distinct_members
    FROM lessons l LEFT JOIN dim_coaches c ON c.coach_id = l.coach_id GROUP BY 1, 2""",
)

MONTHLY_SHOP_REVENUE_SQL = _with(
    PRODUCTS,
    """SELECT strftime(s.transaction_date, '%Y-%m') AS month, p.category AS product_category,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(s.quantity) AS BIGINT) AS quantity,
       CAST(sum(round(CAST(s.quantity AS DECIMAL(6,0)) * s.unit_price, 2)) AS DECIMAL(24,2)) AS gross_amount,
       CAST(sum(s.total_amount) AS DECIMAL(20,2)) AS net_amount
    FROM sales_transactions s LEFT JOIN dim_products p ON p.product_id = s.product_id GROUP BY 1, 2""",
)

MEMBER_SPEND_PROFILE_SQL = """
WITH ids AS (
    SELECT member_id FROM invoices UNION SELECT member_id FROM sales_transactions
    UNION SELECT member_id FROM equipment_rentals UNION SELECT member_id FROM lessons
)
SELECT ids.member_id,
    ids.member_id IN (SELECT CAST(CAST(clublidnummer AS BIGINT) AS VARCHAR) FROM club_members) AS is_known,
    CAST(coalesce((SELECT sum(total_amount) FROM invoices i WHERE i.member_id = ids.member_id
        AND i.status = 'Paid'), 0) AS DECIMAL(20,2)) AS invoices_paid,
    CAST(coalesce((SELECT sum(total_amount) FROM sales_transactions s WHERE s.member_id = ids.member_id), 0)
        AS DECIMAL(20,2)) AS shop_net,
    CAST(coalesce((SELECT sum(rental_fee + late_fee) FROM equipment_rentals r WHERE r.member_id = ids.member_id), 0)
        AS DECIMAL(17,2)) AS rental_fees,
    CAST((SELECT count(*) FROM lessons l WHERE l.member_id = ids.member_id) AS BIGINT) AS lessons
FROM ids WHERE ids.member_id IS NOT NULL
"""

PLAYER_MATCH_RECORDS_SQL = f"""
WITH sides AS (
    SELECT player1_member_id AS player_id, winner_member_id FROM matches
    UNION ALL SELECT player2_member_id, winner_member_id FROM matches
)
SELECT player_id, CAST(count(*) AS BIGINT) AS played,
       CAST(count_if(coalesce(winner_member_id = player_id, false)) AS BIGINT) AS won,
       CAST(count(winner_member_id) AS BIGINT) AS decided,
       {pct('count_if(coalesce(winner_member_id = player_id, false))', 'count(winner_member_id)')} AS win_pct
FROM sides WHERE player_id IS NOT NULL GROUP BY 1
"""

TOURNAMENT_SUMMARY_SQL = _with(
    TOURNAMENTS,
    """per_match AS (
        SELECT x.*, t.tournament_name,
            CAST(length(x.score) - length(replace(x.score, ',', '')) + 1 AS INTEGER) AS sets_played
        FROM matches x LEFT JOIN dim_tournaments t ON t.tournament_id = x.tournament_id
    ),
    players AS (
        SELECT tournament_id, count(DISTINCT p) AS n FROM (
            SELECT tournament_id, player1_member_id AS p FROM matches
            UNION ALL SELECT tournament_id, player2_member_id FROM matches) GROUP BY 1
    )
    SELECT m.tournament_id, m.tournament_name, CAST(count(*) AS BIGINT) AS matches,
        CAST(max(p.n) AS BIGINT) AS players, CAST(sum(m.sets_played) AS BIGINT) AS sets,
        CAST(sum(m.duration_minutes) AS BIGINT) AS minutes
    FROM per_match m LEFT JOIN players p ON p.tournament_id IS NOT DISTINCT FROM m.tournament_id
    GROUP BY 1, 2""",
)

# --- Audits ---------------------------------------------------------------------------------

_KEYS = (
    ("club_members", "clublidnummer"), ("coaches", "coach_id"), ("tournaments", "tournament_id"),
    ("products", "product_id"), ("lessons", "lesson_id"), ("matches", "match_id"), ("invoices", "invoice_id"),
    ("invoice_line_items", "line_item_id"), ("sales_transactions", "transaction_id"),
    ("equipment_rentals", "rental_id"),
)

AUDIT_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in _KEYS
)

_NOT_NULL = (("court_usage", "startdatum"), ("court_usage", "banen"), ("weather_data", "datetime")) + _KEYS

AUDIT_NOT_NULL_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_rows FROM {t}"
    for t, c in _NOT_NULL
) + "\n) WHERE null_rows > 0"

_ORPHAN_CHECKS = (
    ("lessons", "lesson_id", "member_id", "warn"), ("invoices", "invoice_id", "member_id", "warn"),
    ("matches", "match_id", "player1_member_id", "error"), ("matches", "match_id", "player2_member_id", "error"),
    ("matches", "match_id", "winner_member_id", "error"),
    ("sales_transactions", "transaction_id", "member_id", "error"),
    ("equipment_rentals", "rental_id", "member_id", "error"),
)

AUDIT_ORPHAN_MEMBERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS child_table, '{c}' AS child_column, CAST({k} AS VARCHAR) AS child_id, {c} AS member_value, "
    f"'{s}' AS severity FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN "
    f"(SELECT CAST(CAST(clublidnummer AS BIGINT) AS VARCHAR) FROM club_members WHERE clublidnummer IS NOT NULL)"
    for t, k, c, s in _ORPHAN_CHECKS
)

_RELATIONS = (
    ("lessons", "lesson_id", "coach_id", "coaches", "coach_id"),
    ("matches", "match_id", "tournament_id", "tournaments", "tournament_id"),
    ("sales_transactions", "transaction_id", "product_id", "products", "product_id"),
    ("equipment_rentals", "rental_id", "product_id", "products", "product_id"),
    ("invoice_line_items", "line_item_id", "invoice_id", "invoices", "invoice_id"),
)

AUDIT_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c} -> {p}.{f}' AS relation, CAST(x.{k} AS VARCHAR) AS child_id, x.{c} AS missing_value "
    f"FROM {t} x WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{f} = x.{c})"
    for t, k, c, p, f in _RELATIONS
)

AUDIT_WEATHER_DST_DUPLICATES_SQL = """
WITH ts AS (
    SELECT CASE WHEN regexp_matches(trim(datetime), '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}')
                THEN try_cast(trim(datetime) AS TIMESTAMP) END AS t
    FROM weather_data
),
groups AS (
    SELECT t, count(*) AS n,
        t IS NOT NULL AND count(*) = 2 AND month(t) = 10 AND dayofweek(t) = 0 AND day(t) BETWEEN 25 AND 31
          AND hour(t) = 2 AS legal
    FROM ts GROUP BY t HAVING count(*) >= 2
)
SELECT t AS observation_datetime, CAST(n AS BIGINT) AS row_count, 'unexpected duplicate timestamp shape' AS issue_type
FROM groups WHERE NOT legal
UNION ALL
SELECT min(t), CAST(sum(n) AS BIGINT), 'multiple DST fallback duplicate groups in one year'
FROM groups WHERE legal GROUP BY year(t) HAVING count(*) > 1
"""

_LOADED = (
    "coaches", "tournaments", "products", "lessons", "matches", "invoices", "invoice_line_items",
    "sales_transactions", "equipment_rentals",
)


def _fresh(name: str, newest: str, error: bool) -> str:
    age = "CAST(floor(epoch(TIMESTAMP '2025-07-15 00:00:00' - newest) / 86400) AS BIGINT)"
    err = f"WHEN {age} > 365 THEN 'error' " if error else ""
    return (
        f"SELECT '{name}' AS source_name, newest, {age} AS age_days, "
        f"CASE WHEN newest IS NULL THEN 'error' {err}WHEN {age} > 90 THEN 'warn' ELSE 'pass' END AS status "
        f"FROM (SELECT {newest} AS newest FROM {name})"
    )


SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    [
        _fresh("court_usage", "max(CAST(CAST(startdatum AS DATE) AS TIMESTAMP))", False),
        _fresh(
            "club_members",
            "max(CAST(CAST(try_strptime(actieve_lidmaatschap_pen_datum, '%d/%m/%Y') AS DATE) AS TIMESTAMP))",
            False,
        ),
        _fresh(
            "weather_data",
            "max(CASE WHEN regexp_matches(trim(datetime), '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}') "
            "THEN try_cast(trim(datetime) AS TIMESTAMP) END)",
            False,
        ),
    ]
    + [_fresh(t, "max(CAST(loaded_at AS TIMESTAMP))", True) for t in _LOADED]
)

# Query name -> reference SQL, for every query whose result the SQL states exactly.
REFERENCE_SQL: dict[str, str] = {
    "stage_reservations": STAGE_RESERVATIONS_SQL,
    "stage_weather": STAGE_WEATHER_SQL,
    "stage_club_members": STAGE_CLUB_MEMBERS_SQL,
    "normalize_place_names": NORMALIZE_PLACE_NAMES_SQL,
    "normalize_description_text": NORMALIZE_DESCRIPTION_TEXT_SQL,
    "precipitation_alerts": PRECIPITATION_ALERTS_SQL,
    "build_fct_reservations": BUILD_FCT_RESERVATIONS_SQL,
    "enforce_published_contract": ENFORCE_PUBLISHED_CONTRACT_SQL,
    "court_surviving_bookings": COURT_SURVIVING_BOOKINGS_SQL,
    "booking_conflicts": BOOKING_CONFLICTS_SQL,
    "greedy_nonoverlap_bookings": GREEDY_NONOVERLAP_BOOKINGS_SQL,
    "court_date_grid": COURT_DATE_GRID_SQL,
    "build_fct_court_usage": BUILD_FCT_COURT_USAGE_SQL,
    "build_fct_daily_court_stats": BUILD_FCT_DAILY_COURT_STATS_SQL,
    "monthly_court_utilization": MONTHLY_COURT_UTILIZATION_SQL,
    "minute_weighted_daily_utilization": MINUTE_WEIGHTED_DAILY_UTILIZATION_SQL,
    "court_type_mix": COURT_TYPE_MIX_SQL,
    "court_gap_fragmentation": COURT_GAP_FRAGMENTATION_SQL,
    "build_fct_weather": BUILD_FCT_WEATHER_SQL,
    "build_fct_hourly_weather_usage": BUILD_FCT_HOURLY_WEATHER_USAGE_SQL,
    "utilization_by_weather": UTILIZATION_BY_WEATHER_SQL,
    "peak_hours_by_weekday": PEAK_HOURS_BY_WEEKDAY_SQL,
    "daily_weather_summary": DAILY_WEATHER_SUMMARY_SQL,
    "lesson_booking_clashes": LESSON_BOOKING_CLASHES_SQL,
    "duplicate_booking_report": DUPLICATE_BOOKING_REPORT_SQL,
    "booking_cancellation_rate": BOOKING_CANCELLATION_RATE_SQL,
    "booking_lead_time": BOOKING_LEAD_TIME_SQL,
    "build_dim_members": BUILD_DIM_MEMBERS_SQL,
    "member_cohort_churn": MEMBER_COHORT_CHURN_SQL,
    "build_dim_coaches": BUILD_DIM_COACHES_SQL,
    "build_dim_products": BUILD_DIM_PRODUCTS_SQL,
    "build_dim_tournaments": BUILD_DIM_TOURNAMENTS_SQL,
    "build_fct_invoices": BUILD_FCT_INVOICES_SQL,
    "build_fct_invoice_line_items": BUILD_FCT_INVOICE_LINE_ITEMS_SQL,
    "build_fct_lessons": BUILD_FCT_LESSONS_SQL,
    "build_fct_matches": BUILD_FCT_MATCHES_SQL,
    "build_fct_sales_transactions": BUILD_FCT_SALES_TRANSACTIONS_SQL,
    "build_fct_equipment_rentals": BUILD_FCT_EQUIPMENT_RENTALS_SQL,
    "open_rentals": OPEN_RENTALS_SQL,
    "overdue_invoice_aging": OVERDUE_INVOICE_AGING_SQL,
    "invoice_line_reconciliation": INVOICE_LINE_RECONCILIATION_SQL,
    "build_fct_reservation_events": BUILD_FCT_RESERVATION_EVENTS_SQL,
    "build_bridge_member_reservations": BUILD_BRIDGE_MEMBER_RESERVATIONS_SQL,
    "member_segment_activity": MEMBER_SEGMENT_ACTIVITY_SQL,
    "member_booking_frequency": MEMBER_BOOKING_FREQUENCY_SQL,
    "coach_lesson_summary": COACH_LESSON_SUMMARY_SQL,
    "monthly_shop_revenue": MONTHLY_SHOP_REVENUE_SQL,
    "member_spend_profile": MEMBER_SPEND_PROFILE_SQL,
    "player_match_records": PLAYER_MATCH_RECORDS_SQL,
    "tournament_summary": TOURNAMENT_SUMMARY_SQL,
    "audit_day_coverage": AUDIT_DAY_COVERAGE_SQL,
    "audit_balanced_panel": AUDIT_BALANCED_PANEL_SQL,
    "audit_no_future_bookings": AUDIT_NO_FUTURE_BOOKINGS_SQL,
    "audit_court_range": AUDIT_COURT_RANGE_SQL,
    "audit_unique_combination": AUDIT_UNIQUE_COMBINATION_SQL,
    "audit_unique_keys": AUDIT_UNIQUE_KEYS_SQL,
    "audit_not_null": AUDIT_NOT_NULL_SQL,
    "audit_orphan_members": AUDIT_ORPHAN_MEMBERS_SQL,
    "audit_relationships": AUDIT_RELATIONSHIPS_SQL,
    "audit_weather_dst_duplicates": AUDIT_WEATHER_DST_DUPLICATES_SQL,
    "source_freshness": SOURCE_FRESHNESS_SQL,
    "peak_courts_in_use": PEAK_COURTS_IN_USE_SQL,
    "usage_with_latest_weather": USAGE_WITH_LATEST_WEATHER_SQL,
    "distinct_bookers_any_period": DISTINCT_BOOKERS_ANY_PERIOD_SQL,
}
