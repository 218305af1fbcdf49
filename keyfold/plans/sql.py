"""Expected-result SQL (DuckDB dialect) for the queries, over the stored tables as views.

Each constant states what one query returns, written independently of the
Spark plan so that tests can compare the two. The record rules are spelled out
once here as common table expressions.
"""

from __future__ import annotations

from keyfold.functions.text import UNICODE_WHITESPACE

_WS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in UNICODE_WHITESPACE) + "]"
_NUM = f"{_WS}*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}*"
_INT = f"{_WS}*[+-]?[0-9]+{_WS}*"
_STRIP = f"regexp_replace(regexp_replace(%s, '^{_WS}+', ''), '{_WS}+$', '')"

TOPIC_LINES = """SELECT topic, "partition", "offset", decode(value) AS line FROM {table}"""
LANDED_LINES = """SELECT path, line_no, value AS line FROM landing_lines WHERE starts_with(path, 'landing/{kind}/')"""


def tickets_cte(lines_sql: str) -> str:
    """The ticket rule over any query yielding a ``line`` column."""
    return f"""
ticket_lines AS ({lines_sql}),
ticket_parts AS (
  SELECT *, string_split(line, ',') AS f FROM ticket_lines),
ticket_parsed AS (
  SELECT * EXCLUDE (f), f[2] AS flight, f[3] AS fare_class,
         CASE WHEN regexp_full_match(f[4], '{_NUM}')
              THEN CAST({_STRIP % 'f[4]'} AS DOUBLE) END AS amount,
         CASE WHEN line IS NULL THEN 'null value'
              WHEN len(f) < 4 THEN 'fewer than 4 comma fields'
              WHEN NOT regexp_full_match(f[4], '{_NUM}') THEN 'amount is not a decimal number'
         END AS reason
  FROM ticket_parts),
tickets AS (SELECT * FROM ticket_parsed WHERE reason IS NULL)
"""


def pickups_cte(lines_sql: str) -> str:
    """The pickup rule over any query yielding a ``line`` column."""
    return f"""
pickup_lines AS ({lines_sql}),
pickup_parts AS (
  SELECT *, string_split(line, ',') AS f FROM pickup_lines),
pickup_clock AS (
  SELECT *, f[2] AS clock, split_part(split_part(f[2], ' ', 1), ':', 1) AS hour_text,
         string_split(f[2], ' ')[2] AS marker FROM pickup_parts),
pickup_hours AS (
  SELECT *, CASE WHEN regexp_full_match(hour_text, '{_INT}')
                 THEN TRY_CAST({_STRIP % 'hour_text'} AS INTEGER) END AS h FROM pickup_clock),
pickup_parsed AS (
  SELECT * EXCLUDE (f, clock, hour_text, marker, h),
         CAST(CASE WHEN marker = 'PM' AND h <> 12 THEN h + 12
                   WHEN marker = 'AM' AND h = 12 THEN 0 ELSE h END AS INTEGER) AS pickup_hour,
         substr(f[3], 3) AS loc,
         CASE WHEN line IS NULL THEN 'null value'
              WHEN len(f) < 3 THEN 'fewer than 3 comma fields'
              WHEN strpos(clock, ' ') = 0 THEN 'no space in clock field'
              WHEN h IS NULL THEN 'hour is not an integer' END AS reason
  FROM pickup_hours),
pickups AS (SELECT * FROM pickup_parsed WHERE reason IS NULL)
"""


TICKETS_CTE = tickets_cte(TOPIC_LINES.format(table="ticket_feed"))
PICKUPS_CTE = pickups_cte(TOPIC_LINES.format(table="pickup_feed"))

WORDS_CTE = """
word_lines AS (
  SELECT topic, "partition", "offset", decode(value) AS line FROM word_feed),
word_pieces AS (
  SELECT topic, "partition", "offset", unnest(string_split(line, ' ')) AS word,
         generate_subscripts(string_split(line, ' '), 1) - 1 AS pos
  FROM word_lines WHERE line IS NOT NULL),
word_counts AS (SELECT word, count(*) AS n FROM word_pieces GROUP BY word)
"""

WORD_COUNT_SQL = f"WITH {WORDS_CTE} SELECT word, n FROM word_counts"
WORD_COUNT_NONEMPTY_SQL = f"WITH {WORDS_CTE} SELECT word, n FROM word_counts WHERE word <> ''"
TOP_K_WORDS_SQL = f"""WITH {WORDS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM word_counts ORDER BY n DESC, word LIMIT 3"""
SORT_BY_SQL = f"""WITH {WORDS_CTE}
SELECT row_number() OVER (ORDER BY n DESC, word) AS pos, word, n FROM word_counts ORDER BY pos"""
TOKENIZE_SQL = f"""WITH {WORDS_CTE}
SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS pos, word FROM word_pieces"""
MESSAGE_DECODE_SQL = """SELECT topic, "partition", "offset", decode(value) AS line FROM word_feed"""

KEYED_MEAN_SQL = f"""WITH {TICKETS_CTE}
SELECT fare_class, sum(amount) / count(*) AS mean, count(*) AS n FROM tickets GROUP BY fare_class"""
SUM_BY_KEY_SQL = f"""WITH {TICKETS_CTE}
SELECT fare_class, sum(amount) AS total FROM tickets GROUP BY fare_class"""
MULTI_MEASURE_BY_KEY_SQL = f"""WITH {TICKETS_CTE}
SELECT fare_class, sum(amount) AS total, count(*) AS n, min(amount) AS low, max(amount) AS high
FROM tickets GROUP BY fare_class"""
ARGMAX_BY_KEY_SQL = f"""WITH {TICKETS_CTE},
per_flight AS (SELECT fare_class, flight, count(*) AS n FROM tickets GROUP BY fare_class, flight)
SELECT fare_class, n, flight FROM (
  SELECT *, row_number() OVER (PARTITION BY fare_class ORDER BY n DESC, flight DESC) AS r FROM per_flight)
WHERE r = 1"""
ORDERED_DIFFERENCE_SQL = f"""WITH {TICKETS_CTE}
SELECT fare_class, 2 * arg_min(amount, ("partition", "offset")) - sum(amount) AS total, 2 - count(*) AS n
FROM tickets GROUP BY fare_class"""
DIFFERENCE_RATIO_SQL = f"""WITH {TICKETS_CTE},
d AS (SELECT fare_class, 2 * arg_min(amount, ("partition", "offset")) - sum(amount) AS total,
             2 - count(*) AS n FROM tickets GROUP BY fare_class)
SELECT fare_class, total / nullif(n, 0) AS ratio, n FROM d"""
TICKET_EXTRACT_SQL = f"""WITH {TICKETS_CTE}
SELECT topic, "partition", "offset", fare_class, amount FROM tickets"""
MAP_VALUES_SQL = f"""WITH {TICKETS_CTE}
SELECT topic, "partition", "offset", fare_class, amount, CAST(1 AS BIGINT) AS one FROM tickets"""
TICKET_QUARANTINE_SQL = f"""WITH {TICKETS_CTE}
SELECT topic, "partition", "offset", line, reason FROM ticket_parsed WHERE reason IS NOT NULL"""
UDAF_REDUCE_SQL = f"""WITH {TICKETS_CTE}
SELECT fare_class, sum(amount) AS total, count(*) AS n FROM tickets GROUP BY fare_class"""
TAKE_N_SQL = """SELECT "partition", "offset", decode(value) AS line FROM ticket_feed
ORDER BY "partition", "offset" LIMIT 10"""
TOPIC_READ_FROM_OFFSETS_SQL = """SELECT key, value, topic, "partition", "offset", timestamp, timestampType
FROM ticket_feed"""

PICKUP_EXTRACT_SQL = f"""WITH {PICKUPS_CTE}
SELECT topic, "partition", "offset", pickup_hour, loc FROM pickups"""
PICKUP_QUARANTINE_SQL = f"""WITH {PICKUPS_CTE}
SELECT topic, "partition", "offset", line, reason FROM pickup_parsed WHERE reason IS NOT NULL"""
COUNT_BY_COMPOSITE_KEY_SQL = f"""WITH {PICKUPS_CTE}
SELECT pickup_hour, loc, count(*) AS n FROM pickups GROUP BY pickup_hour, loc"""
REPROCESS_QUARANTINE_SQL = f"""WITH {PICKUPS_CTE},
readable AS (
  SELECT pickup_hour, loc, 0 AS repaired FROM pickups
  UNION ALL
  SELECT h, substr(f[3], 3), 1 FROM pickup_hours
  WHERE len(f) >= 3 AND strpos(clock, ' ') = 0 AND h BETWEEN 0 AND 23)
SELECT pickup_hour, loc, count(*) AS n, sum(repaired)::BIGINT AS repaired FROM readable GROUP BY ALL"""
BUSIEST_LOCATION_PER_HOUR_SQL = f"""WITH {PICKUPS_CTE},
per_loc AS (SELECT pickup_hour, loc, count(*) AS n FROM pickups GROUP BY pickup_hour, loc)
SELECT pickup_hour, n, loc FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_hour ORDER BY n DESC, loc DESC) AS r FROM per_loc)
WHERE r = 1 ORDER BY pickup_hour"""
CLOCK_HOUR_SQL = f"""WITH {PICKUPS_CTE}
SELECT DISTINCT clock,
       CAST(CASE WHEN strpos(clock, ' ') = 0 THEN NULL
                 WHEN marker = 'PM' AND h <> 12 THEN h + 12
                 WHEN marker = 'AM' AND h = 12 THEN 0 ELSE h END AS INTEGER) AS pickup_hour
FROM pickup_hours WHERE len(f) >= 2"""

MESSAGE_ENCODE_SQL = f"""SELECT path, line_no, encode(regexp_replace(value, '{_WS}+$', '')) AS value
FROM landing_lines"""

# --- stream queries: chunk b = records with offset % 5 = b; snapshot b covers chunks 0..b ---
_CHUNKED_WORDS = """
chunk_lines AS (
  SELECT "offset" % 5 AS chunk, decode(value) AS line FROM word_feed WHERE value IS NOT NULL),
chunk_words AS (SELECT chunk, unnest(string_split(line, ' ')) AS word FROM chunk_lines),
batches AS (SELECT CAST(range AS INTEGER) AS batch_no FROM range(5))
"""

STREAM_WORD_COUNT_SNAPSHOTS_SQL = f"""WITH {_CHUNKED_WORDS}
SELECT b.batch_no, w.word, count(*) AS n FROM batches b JOIN chunk_words w ON w.chunk <= b.batch_no
GROUP BY b.batch_no, w.word"""
STREAM_WORD_COUNT_UPDATES_SQL = f"""WITH {_CHUNKED_WORDS},
snap AS (SELECT b.batch_no, w.word, count(*) AS n FROM batches b JOIN chunk_words w ON w.chunk <= b.batch_no
         GROUP BY b.batch_no, w.word)
SELECT s.batch_no, s.word, s.n FROM snap s
WHERE EXISTS (SELECT 1 FROM chunk_words c WHERE c.chunk = s.batch_no AND c.word = s.word)"""
STREAM_BATCH_WORD_COUNT_SQL = f"""WITH {_CHUNKED_WORDS}
SELECT CAST(chunk AS INTEGER) AS batch_no, word, count(*) AS n FROM chunk_words GROUP BY chunk, word"""
STREAM_TOP_K_SNAPSHOTS_SQL = f"""WITH {_CHUNKED_WORDS},
snap AS (SELECT b.batch_no, w.word, count(*) AS n FROM batches b JOIN chunk_words w ON w.chunk <= b.batch_no
         GROUP BY b.batch_no, w.word),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY batch_no ORDER BY n DESC, word) AS INTEGER) AS rank
           FROM snap)
SELECT batch_no, rank, word, n FROM ranked WHERE rank <= 3 ORDER BY batch_no, rank"""
STREAM_RUNNING_MEAN_SQL = f"""WITH {TICKETS_CTE},
batches AS (SELECT CAST(range AS INTEGER) AS batch_no FROM range(5))
SELECT b.batch_no, t.fare_class, sum(t.amount) / count(*) AS mean, count(*) AS n
FROM batches b JOIN tickets t ON t."offset" % 5 <= b.batch_no GROUP BY b.batch_no, t.fare_class"""
STREAM_SEEDED_MEAN_SQL = f"""WITH {TICKETS_CTE},
merged AS (SELECT fare_class, amount AS total, 1 AS n FROM tickets
           UNION ALL SELECT fare_class, total, n FROM fare_seed)
SELECT fare_class, sum(total) / sum(n) AS mean, sum(total) AS total, CAST(sum(n) AS BIGINT) AS n
FROM merged GROUP BY fare_class"""
STREAM_CUSTOM_STATE_SQL = f"""WITH {TICKETS_CTE},
batches AS (SELECT CAST(range AS INTEGER) AS batch_no FROM range(5)),
snap AS (SELECT b.batch_no, t.fare_class, sum(t.amount) AS total, count(*) AS n
         FROM batches b JOIN tickets t ON t."offset" % 5 <= b.batch_no GROUP BY b.batch_no, t.fare_class)
SELECT s.* FROM snap s
WHERE EXISTS (SELECT 1 FROM tickets c WHERE c."offset" % 5 = s.batch_no AND c.fare_class = s.fare_class)"""
STREAM_BUSIEST_LOCATION_SNAPSHOTS_SQL = f"""WITH {PICKUPS_CTE},
batches AS (SELECT CAST(range AS INTEGER) AS batch_no FROM range(5)),
per_loc AS (SELECT b.batch_no, p.pickup_hour, p.loc, count(*) AS n
            FROM batches b JOIN pickups p ON p."offset" % 5 <= b.batch_no GROUP BY ALL)
SELECT batch_no, pickup_hour, n, loc FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_no, pickup_hour ORDER BY n DESC, loc DESC) AS r FROM per_loc)
WHERE r = 1 ORDER BY batch_no, pickup_hour"""
STREAM_ALTERNATING_DIFFERENCE_SQL = f"""WITH {TICKETS_CTE},
per_batch AS (
  SELECT fare_class, "offset" % 5 AS batch_no,
         2 * arg_min(amount, ("partition", "offset")) - sum(amount) AS d, 2 - count(*) AS c
  FROM tickets GROUP BY fare_class, "offset" % 5)
SELECT fare_class, sum(CASE WHEN (4 - batch_no) % 2 = 0 THEN d ELSE -d END) AS total,
       CAST(sum(CASE WHEN (4 - batch_no) % 2 = 0 THEN c ELSE -c END) AS BIGINT) AS n
FROM per_batch GROUP BY fare_class"""
STREAM_REPLAY_SQL = """SELECT CAST("offset" % 5 AS BIGINT) AS batch_id, topic, "partition", "offset", value
FROM ticket_feed"""

# --- topic-following jobs and copies -----------------------------------------------
TOPIC_SEEDED_FARE_MEAN_SQL = STREAM_SEEDED_MEAN_SQL
TOPIC_BUSIEST_PICKUP_LOCATION_SQL = BUSIEST_LOCATION_PER_HOUR_SQL
TOPIC_TO_TABLE_SQL = TOPIC_READ_FROM_OFFSETS_SQL
PUBLISH_FILE_LINES_SQL = f"""SELECT CAST(NULL AS BLOB) AS key, encode(regexp_replace(value, '{_WS}+$', '')) AS value
FROM landing_lines
WHERE starts_with(path, 'landing/tickets/') OR starts_with(path, 'landing/pickups/')
   OR starts_with(path, 'landing/notes/')"""

# --- batch against replay over landed files: for correct jobs both sides agree ---------
_NOTE_WORDS = f"""
note_lines AS ({LANDED_LINES.format(kind="notes")}),
note_words AS (SELECT unnest(string_split(line, ' ')) AS word FROM note_lines WHERE line IS NOT NULL),
note_counts AS (SELECT word, count(*) AS n FROM note_words GROUP BY word)
"""
COMPARE_WORD_COUNT_SQL = f"""WITH {_NOTE_WORDS}
SELECT word, n AS batch_n, n AS stream_n, true AS agree FROM note_counts"""
COMPARE_TOP_K_WORDS_SQL = f"""WITH {_NOTE_WORDS}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word AS batch_word, n AS batch_n,
       word AS stream_word, n AS stream_n, true AS agree
FROM note_counts ORDER BY n DESC, word LIMIT 3"""
COMPARE_FARE_MEAN_SQL = f"""WITH {tickets_cte(LANDED_LINES.format(kind="tickets"))}
SELECT fare_class, sum(amount) / count(*) AS batch_mean, count(*) AS batch_n,
       sum(amount) / count(*) AS stream_mean, count(*) AS stream_n, true AS agree
FROM tickets GROUP BY fare_class"""
COMPARE_BUSIEST_LOCATION_SQL = f"""WITH {pickups_cte(LANDED_LINES.format(kind="pickups"))},
per_loc AS (SELECT pickup_hour, loc, count(*) AS n FROM pickups GROUP BY pickup_hour, loc)
SELECT pickup_hour, n AS batch_n, loc AS batch_loc, n AS stream_n, loc AS stream_loc, true AS agree FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_hour ORDER BY n DESC, loc DESC) AS r FROM per_loc)
WHERE r = 1 ORDER BY pickup_hour"""
BATCH_STREAM_RECONCILE_SQL = f"""WITH {TICKETS_CTE}
SELECT fare_class, sum(amount) / count(*) AS batch_mean, sum(amount) / count(*) AS stream_mean,
       count(*) AS batch_n, count(*) AS stream_n, 'match' AS status
FROM tickets GROUP BY fare_class"""

# --- the workloads over landed files --------------------------------------------------
LANDED_WORD_COUNT_SQL = f"""WITH {_NOTE_WORDS} SELECT word, n FROM note_counts"""
LANDED_FARE_MEAN_SQL = f"""WITH {tickets_cte(LANDED_LINES.format(kind="tickets"))}
SELECT fare_class, sum(amount) / count(*) AS mean, count(*) AS n FROM tickets GROUP BY fare_class"""
LANDED_BUSIEST_LOCATION_PER_HOUR_SQL = f"""WITH {pickups_cte(LANDED_LINES.format(kind="pickups"))},
per_loc AS (SELECT pickup_hour, loc, count(*) AS n FROM pickups GROUP BY pickup_hour, loc)
SELECT pickup_hour, n, loc FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_hour ORDER BY n DESC, loc DESC) AS r FROM per_loc)
WHERE r = 1 ORDER BY pickup_hour"""

# Exact distinct words after each replayed micro-batch (the estimate must be within 2% of it).
STREAM_DISTINCT_WORDS_EXACT_SQL = f"""WITH {_CHUNKED_WORDS}
SELECT b.batch_no, count(DISTINCT w.word) AS distinct_words
FROM batches b JOIN chunk_words w ON w.chunk <= b.batch_no GROUP BY b.batch_no ORDER BY b.batch_no"""
STREAM_FARE_RANGE_UPDATES_SQL = f"""WITH {TICKETS_CTE},
batches AS (SELECT CAST(range AS INTEGER) AS batch_no FROM range(5)),
snap AS (SELECT b.batch_no, t.fare_class, min(t.amount) AS low, max(t.amount) AS high, count(*) AS n
         FROM batches b JOIN tickets t ON t."offset" % 5 <= b.batch_no GROUP BY b.batch_no, t.fare_class)
SELECT s.* FROM snap s
WHERE EXISTS (SELECT 1 FROM tickets c WHERE c."offset" % 5 = s.batch_no AND c.fare_class = s.fare_class)"""
STREAM_PICKUP_COUNTS_UPDATES_SQL = f"""WITH {PICKUPS_CTE},
batches AS (SELECT CAST(range AS INTEGER) AS batch_no FROM range(5)),
snap AS (SELECT b.batch_no, p.pickup_hour, p.loc, count(*) AS n
         FROM batches b JOIN pickups p ON p."offset" % 5 <= b.batch_no GROUP BY ALL)
SELECT s.* FROM snap s
WHERE EXISTS (SELECT 1 FROM pickups c
              WHERE c."offset" % 5 = s.batch_no AND c.pickup_hour = s.pickup_hour AND c.loc = s.loc)"""
STREAM_QUARANTINE_COUNTS_SQL = f"""WITH {TICKETS_CTE}
SELECT CAST("offset" % 5 AS INTEGER) AS batch_no, reason, count(*) AS n
FROM ticket_parsed WHERE reason IS NOT NULL GROUP BY ALL"""


# --- tables and reports that a stream keeps ------------------------------------------
_TIMED_LINES = """SELECT topic, "partition", "offset", "timestamp", decode(value) AS line FROM {table}"""

CURRENT_TICKETS_SQL = f"""
WITH {tickets_cte(_TIMED_LINES.format(table="ticket_feed"))}
SELECT split_part(line, ',', 1) AS ticket_no, flight, fare_class, amount, "timestamp" FROM tickets
QUALIFY row_number() OVER (
  PARTITION BY ticket_no ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
"""

TICKET_HISTORY_SQL = f"""
WITH {tickets_cte(_TIMED_LINES.format(table="ticket_feed"))},
numbered AS (SELECT split_part(line, ',', 1) AS ticket_no, * FROM tickets),
marked AS (
  SELECT *, lag((flight, fare_class, amount)) OVER w IS DISTINCT FROM (flight, fare_class, amount) AS new FROM numbered
  WINDOW w AS (PARTITION BY ticket_no ORDER BY "timestamp", topic, "partition", "offset"))
SELECT ticket_no, row_number() OVER w AS version, flight, fare_class, amount, "timestamp" AS valid_from,
       lead("timestamp") OVER w AS valid_to
FROM marked WHERE new WINDOW w AS (PARTITION BY ticket_no ORDER BY "timestamp", topic, "partition", "offset")
"""

MOVING_FARE_MEAN_SQL = f"""
WITH {tickets_cte(_TIMED_LINES.format(table="ticket_feed"))},
ends AS (
  SELECT to_timestamp(3600 * (epoch_us("timestamp") // 3600000000 + k)) AS window_end, fare_class, amount
  FROM tickets, range(1, 25) AS r(k))
SELECT window_end, fare_class, sum(amount) / count(*) AS mean, count(*) AS n FROM ends GROUP BY ALL
"""

BUSY_SPELLS_SQL = f"""
WITH {pickups_cte(_TIMED_LINES.format(table="pickup_feed"))},
marked AS (
  SELECT loc, "timestamp", coalesce("timestamp" - lag("timestamp") OVER w >= INTERVAL 10 MINUTES, true)::INT AS first
  FROM pickups WINDOW w AS (PARTITION BY loc ORDER BY "timestamp")),
spells AS (
  SELECT *, sum(first) OVER (PARTITION BY loc ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS spell FROM marked)
SELECT loc, min("timestamp") AS spell_start, max("timestamp") AS spell_end, count(*) AS n FROM spells GROUP BY loc, spell
"""

BACKFILLED_BUSIEST_LOCATION_SQL = f"""
WITH {pickups_cte("SELECT decode(value) AS line FROM pickup_feed UNION ALL SELECT value FROM landing_lines WHERE starts_with(path, 'landing/pickups/')")},
counts AS (SELECT pickup_hour, loc, count(*) AS n FROM pickups GROUP BY ALL)
SELECT pickup_hour, n, loc FROM counts
QUALIFY row_number() OVER (PARTITION BY pickup_hour ORDER BY n DESC, loc DESC) = 1 ORDER BY pickup_hour
"""

LOAD_LANDED_FILES_SQL = f"""
WITH {tickets_cte(LANDED_LINES.format(kind="tickets"))},
{pickups_cte(LANDED_LINES.format(kind="pickups"))},
judged AS (
  SELECT path, reason FROM ticket_parsed UNION ALL SELECT path, reason FROM pickup_parsed
  UNION ALL SELECT path, NULL FROM landing_lines WHERE starts_with(path, 'landing/notes/'))
SELECT path, split_part(path, '/', 2) AS kind, count(*) AS lines, count(*) - count(reason) AS loaded, count(reason) AS rejected
FROM judged GROUP BY path
"""

_RECORDS = " UNION ALL ".join(f"SELECT * FROM {t}" for t in ("ticket_feed", "pickup_feed", "word_feed"))
TOPIC_AUDIT_SQL = f"""
WITH records AS ({_RECORDS}),
marked AS (
  SELECT r.*, r.value = before.value AND octet_length(r.value) > 0 AS again FROM records r LEFT JOIN records before
  ON r.topic = before.topic AND r."partition" = before."partition" AND r."offset" = before."offset" + 1)
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing, count(*) FILTER (value IS NULL) AS null_values,
       count(*) FILTER (octet_length(value) = 0) AS empty_values,
       count(*) FILTER (value IS NOT NULL AND try(decode(value)) IS NULL) AS not_utf8, count(*) FILTER (again) AS resent
FROM marked GROUP BY ALL
"""

LATE_RECORD_LOSSES_SQL = """
WITH records AS (
  SELECT topic, "partition", "offset", "timestamp" FROM ticket_feed
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM pickup_feed
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM word_feed),
delays AS (
  SELECT topic, max("timestamp") OVER (
    PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - "timestamp" AS delay
  FROM records)
SELECT topic, m AS limit_minutes, count(*) AS records, count(*) FILTER (delay > to_minutes(m)) AS late
FROM delays, (SELECT unnest([1, 10, 60, 360, 1440, 2880]) AS m) GROUP BY ALL
"""

_DAILY_WORDS = """
words AS (
  SELECT (DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER)) AS day,
         unnest(string_split(decode(value), ' ')) AS word FROM word_feed),
counts AS (SELECT day, word, count(*) AS n FROM words GROUP BY ALL)
"""
TRENDING_WORDS_SQL = f"""
WITH {_DAILY_WORDS},
grown AS (
  SELECT c.day, c.word, c.n, c.n - coalesce(b.n, 0) AS growth FROM counts c LEFT JOIN counts b ON b.word = c.word AND b.day = c.day - 1
  WHERE c.day - 1 IN (SELECT day FROM counts))
SELECT day, row_number() OVER (PARTITION BY day ORDER BY growth DESC, word) AS rank, word, n, growth FROM grown
WHERE growth > 0 QUALIFY rank <= 3
"""
# The exact numbers that the estimates of returning words are held against.
RETURNING_WORDS_EXACT_SQL = f"""
WITH {_DAILY_WORDS}
SELECT c.day, count(*) AS words, count(b.word) AS returning,
       count(*) - count(b.word) + (SELECT count(*) FROM counts o WHERE o.day = c.day - 1) AS together
FROM counts c LEFT JOIN counts b ON b.word = c.word AND b.day = c.day - 1
WHERE c.day - 1 IN (SELECT day FROM counts) GROUP BY c.day ORDER BY c.day
"""
