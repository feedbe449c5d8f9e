"""SQL statements (DuckDB dialect) of what the jobs over stored results return.

Each constant states what one job in :mod:`gridtally.plans.stored` or
:mod:`gridtally.plans.summary_tables` returns, over a view ``result_rows``
of the stored results.  They are written from the definitions, not from the
Spark plans: hourly windows and day totals are literal range predicates per
hour rather than bucket arithmetic, so comparing both checks one against the
other.  Spark never runs these; the tests run them in DuckDB.
"""

from __future__ import annotations


def _grid(col: str) -> str:
    rows = ", ".join(
        f"""try_cast(json_extract({col}, '$."{k}"') AS INTEGER[])""" for k in range(1, 7)
    )
    return (
        f"CASE WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' "
        f"THEN list_filter([{rows}], lambda r: r IS NOT NULL) END"
    )


def _hour_end(col: str) -> str:
    return (
        f"(CASE WHEN date_trunc('hour', {col}) = {col} THEN {col} "
        f"ELSE date_trunc('hour', {col}) + INTERVAL 1 HOUR END)"
    )


def _label(col: str) -> str:
    return f"(CASE WHEN CAST({col} AS TIME) = TIME '00:00:00' THEN {col} - INTERVAL 1 SECOND ELSE {col} END)"


# Stored rows with grids read from their JSON text.
TYPED = f"""typed AS (
  SELECT id, created_at, processed_at, user_id, wordle_id, attempts_count, message,
         {_grid('attempts')} AS attempts, attempts AS attempts_text
  FROM result_rows)"""

# Every whole hour from the first to the last window holding a row.
HOURS = f"""bounds AS (SELECT min({_hour_end('created_at')}) AS lo, max({_hour_end('created_at')}) AS hi FROM typed),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS t FROM bounds)"""

SCORE = """CASE WHEN attempts_count = 6 AND len(attempts) >= 6 AND attempts[6] <> [2, 2, 2, 2, 2]
     THEN 'X' ELSE CAST(attempts_count AS VARCHAR) END"""

LEGACY_SCORE = """CASE WHEN attempts_count = 6 AND len(attempts) >= 6
     THEN 'X' ELSE CAST(attempts_count AS VARCHAR) END"""

# Puzzle id text as a number; these statements fold full-width digits only.
PUZZLE = "TRY_CAST(translate(wordle_id, '０１２３４５６７８９', '0123456789') AS INTEGER)"
DAY_PUZZLE = "CAST(date_diff('day', DATE '2021-06-19', CAST(created_at AS DATE)) AS INTEGER)"

IN_WINDOW = "r.created_at > h.t - INTERVAL 1 HOUR AND r.created_at <= h.t"
IN_DAY_TOTAL = (
    "CAST(r.created_at AS DATE) = CAST(h.t - INTERVAL 1 SECOND AS DATE) AND r.created_at <= h.t"
)


def _stats(source: str = "typed") -> str:
    return f"""SELECT {_label('h.t')} AS hour_window,
  (SELECT count(*) FROM {source} r WHERE {IN_WINDOW}) AS results_last_hour,
  (SELECT count(DISTINCT r.attempts) FROM {source} r WHERE {IN_WINDOW}) AS unique_results_last_hour,
  (SELECT count(*) FROM {source} r WHERE {IN_DAY_TOTAL}) AS results_total_count,
  (SELECT count(DISTINCT r.attempts) FROM {source} r WHERE {IN_DAY_TOTAL}) AS unique_results_total_count
FROM hours h"""


GRIDS_FROM_JSON_SQL = f"WITH {TYPED} SELECT id, processed_at, attempts FROM typed"

RENDER_GRIDS_SQL = f"""WITH {TYPED}
SELECT id, processed_at,
  array_to_string(list_transform(attempts, lambda r:
      array_to_string(list_transform(r, lambda c: ['⬜', '🟨', '🟩'][c + 1]), '')), '   ' || chr(10) || '   ') AS rendered
FROM typed"""

SCORE_RESULTS_SQL = f"WITH {TYPED} SELECT id, processed_at, attempts_count, {SCORE} AS score FROM typed"

LABEL_HOUR_WINDOWS_SQL = f"""WITH {TYPED}
SELECT id, created_at, {_hour_end('created_at')} AS hour_end, {_label(_hour_end('created_at'))} AS hour_window
FROM typed"""

# T defaults to the end of the last window holding a row.
FILTER_LAST_HOUR_SQL = f"""WITH {TYPED}, {HOURS}
SELECT r.id, r.created_at FROM typed r, bounds b
WHERE r.created_at > b.hi - INTERVAL 1 HOUR AND r.created_at <= b.hi"""

FILTER_DAY_TO_DATE_SQL = f"""WITH {TYPED}, {HOURS}
SELECT r.id, r.created_at FROM typed r, bounds b
WHERE CAST(r.created_at AS DATE) = CAST(b.hi - INTERVAL 1 SECOND AS DATE) AND r.created_at <= b.hi"""

NORMALIZE_STORED_RESULTS_SQL = f"""WITH {TYPED}
SELECT id, created_at, processed_at, user_id, wordle_id, attempts_count, message, attempts,
       CAST(created_at AS DATE) AS created_date
FROM typed
WHERE id IS NOT NULL AND created_at IS NOT NULL AND processed_at IS NOT NULL AND user_id IS NOT NULL
  AND wordle_id IS NOT NULL AND attempts_count IS NOT NULL AND message IS NOT NULL"""

DEDUPE_STORED_RESULTS_SQL = """SELECT id, created_at, processed_at, user_id, wordle_id, attempts_count, message, attempts
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY processed_at NULLS LAST, message NULLS LAST,
        attempts NULLS LAST, created_at, user_id, wordle_id, attempts_count) AS rn
      FROM result_rows WHERE id IS NOT NULL)
WHERE rn = 1"""

DUPLICATE_RESULTS_REPORT_SQL = """SELECT id, count(*) AS copies,
  count(DISTINCT struct_pack(created_at, processed_at, user_id, wordle_id, attempts_count, message, attempts)) AS distinct_copies,
  min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
FROM result_rows GROUP BY id HAVING count(*) > 1"""

GRID_CONSISTENCY_CHECK_SQL = f"""WITH {TYPED}, checked AS (
  SELECT id, processed_at, attempts_count,
         CAST(len(attempts) AS INTEGER) AS grid_rows,
         CASE WHEN attempts IS NULL THEN NULL
              ELSE coalesce(attempts[len(attempts)] = [2, 2, 2, 2, 2], false) END AS last_green,
         attempts
  FROM typed)
SELECT id, processed_at, attempts_count, grid_rows, last_green FROM checked
WHERE attempts IS NULL OR grid_rows <> attempts_count OR (attempts_count < 6 AND NOT last_green)"""

HOURLY_COUNTS_SQL = f"""WITH {TYPED}
SELECT {_label(_hour_end('created_at'))} AS hour_window, count(*) AS results_last_hour
FROM typed WHERE created_at IS NOT NULL GROUP BY 1"""

HOURLY_UNIQUE_GRIDS_SQL = f"""WITH {TYPED}
SELECT {_label(_hour_end('created_at'))} AS hour_window, count(DISTINCT attempts) AS unique_results_last_hour
FROM typed WHERE created_at IS NOT NULL GROUP BY 1"""

HOURLY_STATS_SQL = f"WITH {TYPED}, {HOURS} {_stats()}"

DAY_TO_DATE_COUNTS_SQL = f"""WITH {TYPED}, {HOURS}, stats AS ({_stats()})
SELECT hour_window, results_total_count FROM stats"""

DAY_TO_DATE_UNIQUE_GRIDS_SQL = f"""WITH {TYPED}, {HOURS}, stats AS ({_stats()})
SELECT hour_window, unique_results_total_count FROM stats"""

HOURLY_STATS_DAY_PUZZLE_SQL = f"""WITH {TYPED.replace('FROM result_rows)', f'FROM result_rows WHERE {PUZZLE} = {DAY_PUZZLE})')}, {HOURS}
{_stats()}"""

GRID_COUNTS_HOURLY_SQL = f"""WITH {TYPED}
SELECT {_label(_hour_end('created_at'))} AS hour_window, attempts AS result, count(*) AS total_count
FROM typed WHERE created_at IS NOT NULL GROUP BY 1, 2"""

TOP_GRIDS_HOURLY_SQL = f"""WITH {TYPED}, counts AS (
  SELECT {_label(_hour_end('created_at'))} AS hour_window, attempts AS result, count(*) AS total_count
  FROM typed WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT hour_window, CAST(rank AS INTEGER) AS rank, result, total_count FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_window ORDER BY total_count DESC, result ASC NULLS FIRST) AS rank
  FROM counts) WHERE rank <= 5"""

SCORE_DISTRIBUTION_SQL = f"""WITH {TYPED}
SELECT {_label(_hour_end('created_at'))} AS hour_window, {SCORE} AS score, count(*) AS score_total_count
FROM typed WHERE created_at IS NOT NULL GROUP BY 1, 2"""

SCORE_DISTRIBUTION_LEGACY_SQL = f"""WITH {TYPED}
SELECT {_label(_hour_end('created_at'))} AS hour_window, {LEGACY_SCORE} AS score, count(*) AS score_total_count
FROM typed WHERE created_at IS NOT NULL GROUP BY 1, 2"""

DAILY_FINAL_TOTALS_SQL = f"""WITH {TYPED}
SELECT CAST(created_at AS DATE) AS day, count(*) AS results, count(DISTINCT attempts) AS unique_results
FROM typed WHERE created_at IS NOT NULL GROUP BY 1"""

SCORE_DISTRIBUTION_DAILY_SQL = f"""WITH {TYPED}
SELECT CAST(created_at AS DATE) AS day, {SCORE} AS score, count(*) AS results
FROM typed WHERE created_at IS NOT NULL GROUP BY 1, 2"""

SCORE_DISTRIBUTION_BY_PUZZLE_SQL = f"""WITH {TYPED}, counts AS (
  SELECT {PUZZLE} AS puzzle, {SCORE} AS score, count(*) AS results FROM typed GROUP BY 1, 2)
SELECT puzzle, score, results, results / sum(results) OVER (PARTITION BY puzzle) AS share FROM counts"""

TOP_GRIDS_DAILY_SQL = f"""WITH {TYPED}, counts AS (
  SELECT CAST(created_at AS DATE) AS day, attempts AS result, count(*) AS total_count
  FROM typed WHERE created_at IS NOT NULL AND attempts IS NOT NULL GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, result, total_count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY total_count DESC, result ASC) AS rank
  FROM counts) WHERE rank <= 5"""

PUZZLE_DAY_MISMATCH_SQL = f"""WITH {TYPED}
SELECT CAST(created_at AS DATE) AS day, {PUZZLE} - {DAY_PUZZLE} AS "offset", count(*) AS results
FROM typed WHERE created_at IS NOT NULL GROUP BY 1, 2"""

ATTEMPT_ROW_COMPLETENESS_SQL = f"""WITH {TYPED}, guesses AS (
  SELECT CAST(generate_subscripts(attempts, 1) AS INTEGER) AS attempt, unnest(attempts) AS row FROM typed)
SELECT attempt, CAST(len(list_filter(row, lambda c: c = 2)) AS INTEGER) AS greens, count(*) AS guesses,
       avg(len(list_filter(row, lambda c: c = 1))) AS avg_yellows
FROM guesses GROUP BY 1, 2"""

PUZZLE_DIFFICULTY_SQL = f"""WITH {TYPED}, scored AS (SELECT {PUZZLE} AS puzzle, {SCORE} AS score, attempts_count FROM typed)
SELECT puzzle, count(*) AS results, count(*) FILTER (WHERE score <> 'X') AS wins,
       count(*) FILTER (WHERE score = 'X') AS losses,
       avg(attempts_count) FILTER (WHERE score <> 'X') AS mean_attempts_of_wins,
       count(*) FILTER (WHERE score = 'X') / count(*) AS loss_rate
FROM scored GROUP BY puzzle"""

PLAYERS_DAILY_SQL = f"""WITH {TYPED}
SELECT CAST(created_at AS DATE) AS day, count(*) AS results, count(DISTINCT user_id) AS players,
       count(*) / count(DISTINCT user_id) AS results_per_player
FROM typed WHERE created_at IS NOT NULL GROUP BY 1"""

USER_STREAKS_SQL = f"""WITH {TYPED}, played AS (
  SELECT DISTINCT user_id, {PUZZLE} AS puzzle FROM typed WHERE user_id IS NOT NULL AND {PUZZLE} IS NOT NULL),
runs AS (SELECT *, puzzle - row_number() OVER (PARTITION BY user_id ORDER BY puzzle) AS run FROM played)
SELECT user_id, min(puzzle) AS first_puzzle, max(puzzle) AS last_puzzle, count(*) AS puzzles
FROM runs GROUP BY user_id, run"""

# The refresh job's default hour is the last window holding a row.
REFRESH_HOUR_SUMMARIES_SQL = f"""WITH {TYPED}, bounds AS (SELECT max({_hour_end('created_at')}) AS hi FROM typed),
hours AS (SELECT hi AS t FROM bounds) {_stats()}"""

BACKFILL_HOUR_SUMMARIES_SQL = HOURLY_STATS_SQL

INCREMENTAL_HOURLY_REFRESH_SQL = HOURLY_STATS_SQL

# Late rows were stored more than an hour after their window closed; their own
# window and every later hour of their day's totals (through the first midnight
# after them) are recomputed.
LATE_ROWS_REFRESH_SQL = f"""WITH {TYPED}, late AS (
  SELECT {_hour_end('created_at')} AS he, date_trunc('day', created_at) + INTERVAL 1 DAY AS until
  FROM typed WHERE processed_at > {_hour_end('created_at')} + INTERVAL 1 HOUR),
hours AS (SELECT DISTINCT unnest(generate_series(he, until, INTERVAL 1 HOUR)) AS t FROM late)
SELECT {_label('h.t')} AS hour_window,
  (SELECT count(*) FROM late l WHERE l.he = h.t) AS late_rows,
  (SELECT count(*) FROM typed r WHERE {IN_WINDOW}) AS results_last_hour,
  (SELECT count(DISTINCT r.attempts) FROM typed r WHERE {IN_WINDOW}) AS unique_results_last_hour,
  (SELECT count(*) FROM typed r WHERE {IN_DAY_TOTAL}) AS results_total_count,
  (SELECT count(DISTINCT r.attempts) FROM typed r WHERE {IN_DAY_TOTAL}) AS unique_results_total_count
FROM hours h"""

# Dashboard views: the day defaults to the first day with statistics and the
# hour to that day's first hour.
STATS = f"{TYPED}, {HOURS}, stats AS ({_stats()})"
FIRST_DAY = "first_day AS (SELECT min(CAST(hour_window AS DATE)) AS d FROM stats)"
FIRST_HOUR = (
    "first_hour AS (SELECT min(hour_window) AS h FROM stats, first_day "
    "WHERE CAST(hour_window AS DATE) = first_day.d)"
)
TOP_COUNTS = f"""top AS (
  SELECT hour_window, CAST(rank AS INTEGER) AS rank, result, total_count FROM (
    SELECT *, row_number() OVER (PARTITION BY hour_window ORDER BY total_count DESC, result ASC NULLS FIRST) AS rank
    FROM (SELECT {_label(_hour_end('created_at'))} AS hour_window, attempts AS result, count(*) AS total_count
          FROM typed WHERE created_at IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 5)"""
DIST_COUNTS = f"""dist AS (
  SELECT {_label(_hour_end('created_at'))} AS hour_window, {SCORE} AS score, count(*) AS score_total_count
  FROM typed WHERE created_at IS NOT NULL GROUP BY 1, 2)"""

STATS_DATE_RANGE_SQL = f"""WITH {STATS}
SELECT min(CAST(hour_window AS DATE)) AS min_date, max(CAST(hour_window AS DATE)) AS max_date FROM stats"""

STATS_FOR_DAY_SQL = f"""WITH {STATS}, {FIRST_DAY}
SELECT stats.* FROM stats, first_day WHERE CAST(hour_window AS DATE) = first_day.d"""

HOUR_METRICS_SQL = f"""WITH {STATS}, {FIRST_DAY}, {FIRST_HOUR}
SELECT stats.* FROM stats, first_hour WHERE hour_window = first_hour.h"""

DAILY_TOTALS_SQL = f"""WITH {STATS}, {FIRST_DAY}
SELECT strftime(hour_window, '%H:%M:%S') AS hour, results_total_count, unique_results_total_count
FROM stats, first_day WHERE CAST(hour_window AS DATE) = first_day.d"""

TOP_GRIDS_FOR_HOUR_SQL = f"""WITH {STATS}, {FIRST_DAY}, {FIRST_HOUR}, {TOP_COUNTS}
SELECT rank, result, total_count FROM top, first_hour WHERE hour_window = first_hour.h"""

DISTRIBUTION_FOR_DAY_SQL = f"""WITH {STATS}, {FIRST_DAY}, {DIST_COUNTS}
SELECT hour_window, score, score_total_count FROM dist, first_day WHERE CAST(hour_window AS DATE) = first_day.d"""

DISTRIBUTION_FOR_HOUR_SQL = f"""WITH {STATS}, {FIRST_DAY}, {FIRST_HOUR}, {DIST_COUNTS}
SELECT score, score_total_count FROM dist, first_hour WHERE hour_window = first_hour.h"""

QUERIES = {
    "grids_from_json": GRIDS_FROM_JSON_SQL,
    "render_grids": RENDER_GRIDS_SQL,
    "score_results": SCORE_RESULTS_SQL,
    "label_hour_windows": LABEL_HOUR_WINDOWS_SQL,
    "filter_last_hour": FILTER_LAST_HOUR_SQL,
    "filter_day_to_date": FILTER_DAY_TO_DATE_SQL,
    "normalize_stored_results": NORMALIZE_STORED_RESULTS_SQL,
    "dedupe_stored_results": DEDUPE_STORED_RESULTS_SQL,
    "duplicate_results_report": DUPLICATE_RESULTS_REPORT_SQL,
    "grid_consistency_check": GRID_CONSISTENCY_CHECK_SQL,
    "hourly_counts": HOURLY_COUNTS_SQL,
    "hourly_unique_grids": HOURLY_UNIQUE_GRIDS_SQL,
    "day_to_date_counts": DAY_TO_DATE_COUNTS_SQL,
    "day_to_date_unique_grids": DAY_TO_DATE_UNIQUE_GRIDS_SQL,
    "hourly_stats": HOURLY_STATS_SQL,
    "hourly_stats_day_puzzle": HOURLY_STATS_DAY_PUZZLE_SQL,
    "grid_counts_hourly": GRID_COUNTS_HOURLY_SQL,
    "top_grids_hourly": TOP_GRIDS_HOURLY_SQL,
    "score_distribution": SCORE_DISTRIBUTION_SQL,
    "score_distribution_legacy": SCORE_DISTRIBUTION_LEGACY_SQL,
    "daily_final_totals": DAILY_FINAL_TOTALS_SQL,
    "score_distribution_daily": SCORE_DISTRIBUTION_DAILY_SQL,
    "score_distribution_by_puzzle": SCORE_DISTRIBUTION_BY_PUZZLE_SQL,
    "top_grids_daily": TOP_GRIDS_DAILY_SQL,
    "puzzle_day_mismatch": PUZZLE_DAY_MISMATCH_SQL,
    "attempt_row_completeness": ATTEMPT_ROW_COMPLETENESS_SQL,
    "refresh_hour_summaries": REFRESH_HOUR_SUMMARIES_SQL,
    "backfill_hour_summaries": BACKFILL_HOUR_SUMMARIES_SQL,
    "incremental_hourly_refresh": INCREMENTAL_HOURLY_REFRESH_SQL,
    "late_rows_refresh": LATE_ROWS_REFRESH_SQL,
    "puzzle_difficulty": PUZZLE_DIFFICULTY_SQL,
    "players_daily": PLAYERS_DAILY_SQL,
    "user_streaks": USER_STREAKS_SQL,
    "stats_date_range": STATS_DATE_RANGE_SQL,
    "stats_for_day": STATS_FOR_DAY_SQL,
    "hour_metrics": HOUR_METRICS_SQL,
    "daily_totals": DAILY_TOTALS_SQL,
    "top_grids_for_hour": TOP_GRIDS_FOR_HOUR_SQL,
    "distribution_for_day": DISTRIBUTION_FOR_DAY_SQL,
    "distribution_for_hour": DISTRIBUTION_FOR_HOUR_SQL,
}
