"""Reference SQL for the reports, written for DuckDB over the same tables.

Each constant states, in plain SQL over the views ``donations``,
``donation_json`` and ``category_groups``, what one report returns; the test
suite runs it in DuckDB and compares the rows with the Spark report. Money is
summed in whole cents there too, so both engines give identical totals.
"""

from __future__ import annotations

from donata.functions.text import WHITE_SPACE

# Completion time: trimmed text of the accepted layout, built into a timestamp;
# impossible dates fail the cast and give NULL.
_TRIMMED = f"trim(dateCompleted, '{WHITE_SPACE}')"
_LAYOUT = r"\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?"
_TIMED = "substr(t, 11, 1) IN (' ', 'T')"
_TS = f"""CASE WHEN regexp_full_match(t, '{_LAYOUT}')
      AND try_cast(substr(t, 1, 4) AS INT) >= 1
      AND (NOT {_TIMED} OR (try_cast(substr(t, 12, 2) AS INT) <= 23
           AND try_cast(substr(t, 15, 2) AS INT) <= 59 AND try_cast(substr(t, 18, 2) AS INT) <= 59))
    THEN try_cast(substr(t, 1, 10) || ' ' || CASE WHEN {_TIMED}
         THEN substr(t, 12, 8) || coalesce(regexp_extract(t, '^.{{19}}(\\.\\d{{1,6}})', 1), '')
         ELSE '00:00:00' END AS TIMESTAMP) END"""

# Donations with their parsed completion time ts, date d and hour h.
PARSED = f"""parsed AS (
  SELECT *, CAST(ts AS DATE) AS d, CAST(hour(ts) AS INTEGER) AS h
  FROM (SELECT *, {_TS} AS ts FROM (SELECT *, {_TRIMMED} AS t FROM donations))
)"""

_CENTS = "CAST(round(amount * 100) AS BIGINT)"
_AMOUNT = f"CAST(sum({_CENTS}) AS DOUBLE) / 100"
_COLS = "id, charityName, charityCategory, dateCompleted, amount, donorFirstName, donorLastName"
_LOOKUP = "(SELECT letter, major_group FROM category_groups WHERE regexp_full_match(letter, '[A-Z]'))"

HOURLY_TOTALS = f"""WITH {PARSED}
SELECT d AS date, h AS hour, count(id) AS count, {_AMOUNT} AS amount
FROM parsed GROUP BY d, h ORDER BY d NULLS FIRST, h NULLS FIRST"""

HOURLY_TOTALS_FOR_CATEGORY = f"""WITH {PARSED}
SELECT d AS date, h AS hour, count(id) AS count, {_AMOUNT} AS amount
FROM parsed WHERE charityCategory = 'B' GROUP BY d, h ORDER BY d NULLS FIRST, h NULLS FIRST"""

PREVIEW_HOURLY_TOTALS = HOURLY_TOTALS + "\nLIMIT 20"

CATEGORY_TOTALS = f"""SELECT charityCategory, count(id) AS count, {_AMOUNT} AS amount
FROM donations GROUP BY charityCategory
ORDER BY amount DESC NULLS LAST, charityCategory NULLS FIRST"""

ADD_DATE_HOUR = f"""WITH {PARSED}
SELECT {_COLS}, h AS hour, d AS date FROM parsed"""

DONATIONS_FOR_CHARITY = f"SELECT {_COLS} FROM donations WHERE charityName = 'Lantern Harbor Relief'"

REGISTER_DONATIONS_VIEW = f"SELECT {_COLS} FROM donations"

DISTINCT_DONATIONS = f"SELECT DISTINCT {_COLS} FROM donations"

LABEL_CATEGORIES = f"""SELECT id, charityCategory, g.major_group AS majorGroup
FROM donations LEFT JOIN {_LOOKUP} g ON charityCategory = g.letter"""

DAILY_TOTALS = f"""WITH {PARSED}
SELECT d AS date, count(id) AS count, {_AMOUNT} AS amount FROM parsed GROUP BY d"""

CHARITY_TOTALS = f"""SELECT charityName, count(id) AS count, {_AMOUNT} AS amount
FROM donations GROUP BY charityName ORDER BY amount DESC NULLS LAST, charityName"""

HOURLY_TOTALS_ALL_CATEGORIES = f"""WITH {PARSED}
SELECT charityCategory, d AS date, h AS hour, count(id) AS count, {_AMOUNT} AS amount
FROM parsed GROUP BY charityCategory, d, h"""

CHARITY_HOURLY_TOTALS = f"""WITH {PARSED}
SELECT charityName, d AS date, h AS hour, count(id) AS count, {_AMOUNT} AS amount
FROM parsed GROUP BY charityName, d, h"""

HOURLY_TOTALS_BY_MAJOR_GROUP = f"""WITH {PARSED}
SELECT g.major_group AS majorGroup, d AS date, h AS hour, count(id) AS count, {_AMOUNT} AS amount
FROM parsed LEFT JOIN {_LOOKUP} g ON charityCategory = g.letter
GROUP BY g.major_group, d, h"""

MAJOR_GROUP_TOTALS = f"""WITH grouped AS (
  SELECT g.major_group AS majorGroup, count(id) AS count, sum({_CENTS}) AS cents
  FROM donations LEFT JOIN {_LOOKUP} g ON charityCategory = g.letter GROUP BY g.major_group
)
SELECT majorGroup, count, CAST(cents AS DOUBLE) / 100 AS amount,
       CAST(cents AS DOUBLE) / nullif((SELECT sum(cents) FROM grouped), 0) AS share
FROM grouped ORDER BY amount DESC NULLS LAST, majorGroup NULLS FIRST"""

LABELED_CATEGORY_TOTALS = f"""SELECT charityCategory, g.major_group AS majorGroup, count(id) AS count,
       {_AMOUNT} AS amount
FROM donations LEFT JOIN {_LOOKUP} g ON charityCategory = g.letter
GROUP BY charityCategory, g.major_group
ORDER BY amount DESC NULLS LAST, charityCategory NULLS FIRST"""

LEADING_CATEGORY = f"""WITH totals AS (
  SELECT charityCategory, count(id) AS count, sum({_CENTS}) AS cents FROM donations GROUP BY charityCategory
)
SELECT charityCategory, g.major_group AS majorGroup, count, CAST(cents AS DOUBLE) / 100 AS amount,
       CAST(cents AS DOUBLE) / nullif((SELECT sum(cents) FROM totals), 0) AS share
FROM totals LEFT JOIN {_LOOKUP} g ON charityCategory = g.letter
ORDER BY cents DESC NULLS LAST, charityCategory NULLS FIRST LIMIT 1"""

_GROUP_COLUMNS = [
    ("Arts, Culture, and Humanities", "arts"),
    ("Education", "education"),
    ("Environment and Animals", "environment"),
    ("Health", "health"),
    ("Human Services", "human_services"),
    ("International, Foreign Affairs", "international"),
    ("Public, Societal Benefit", "public_benefit"),
    ("Religion Related", "religion"),
    ("Mutual/Membership Benefit", "mutual_benefit"),
    ("Unknown, Unclassified", "unknown"),
]
_PIVOT_SUMS = ",\n       ".join(
    f"CAST(sum({_CENTS}) FILTER (WHERE g.major_group = '{group}') AS DOUBLE) / 100 AS {name}"
    for group, name in _GROUP_COLUMNS
)
HOURLY_MAJOR_GROUP_PIVOT = f"""WITH {PARSED}
SELECT d AS date, h AS hour,
       {_PIVOT_SUMS},
       CAST(sum({_CENTS}) FILTER (WHERE g.major_group IS NULL) AS DOUBLE) / 100 AS unlabeled
FROM parsed LEFT JOIN {_LOOKUP} g ON charityCategory = g.letter GROUP BY d, h"""

CATEGORY_SHARES = f"""WITH totals AS (
  SELECT charityCategory, count(id) AS count, sum({_CENTS}) AS cents FROM donations GROUP BY charityCategory
)
SELECT charityCategory, count, CAST(cents AS DOUBLE) / 100 AS amount,
       CAST(cents AS DOUBLE) / nullif((SELECT sum(cents) FROM totals), 0) AS amount_share,
       CAST(count AS DOUBLE) / nullif((SELECT sum(count) FROM totals), 0) AS count_share
FROM totals"""

HOUR_OF_DAY_PROFILE = f"""WITH {PARSED}
SELECT h AS hour, count(id) AS count, {_AMOUNT} AS amount,
       CAST(sum({_CENTS}) AS DOUBLE) / count(amount) / 100 AS avg_amount
FROM parsed GROUP BY h"""

WEEKDAY_HOUR_TOTALS = f"""WITH {PARSED}
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, h AS hour, count(id) AS count, {_AMOUNT} AS amount
FROM parsed GROUP BY isodow(ts), h"""

MONTHLY_CATEGORY_TOTALS = f"""WITH {PARSED}
SELECT strftime(ts, '%Y-%m') AS month, charityCategory, count(id) AS count, {_AMOUNT} AS amount
FROM parsed GROUP BY strftime(ts, '%Y-%m'), charityCategory"""

AMOUNT_BANDS = f"""SELECT band, count(*) AS rows, {_AMOUNT} AS amount FROM (
  SELECT *, CASE WHEN amount IS NULL THEN 'missing' WHEN amount < 0 THEN 'negative'
    WHEN amount = 0 THEN 'zero' WHEN amount < 10 THEN 'under_10' WHEN amount < 50 THEN '10_to_50'
    WHEN amount < 100 THEN '50_to_100' WHEN amount < 500 THEN '100_to_500'
    WHEN amount < 1000 THEN '500_to_1000' ELSE '1000_plus' END AS band
  FROM donations) GROUP BY band"""

DONOR_TOTALS = f"""SELECT donorFirstName, donorLastName, count(id) AS count, {_AMOUNT} AS amount,
       count(DISTINCT charityName) AS charities
FROM donations GROUP BY donorFirstName, donorLastName"""

REPEAT_DONORS = f"""WITH {PARSED}
SELECT donorFirstName, donorLastName, count(DISTINCT d) AS days, min(d) AS first_date, max(d) AS last_date
FROM parsed WHERE donorFirstName IS NOT NULL AND donorLastName IS NOT NULL AND d IS NOT NULL
GROUP BY donorFirstName, donorLastName HAVING count(DISTINCT d) >= 2"""

TOP_CHARITIES_PER_CATEGORY = f"""WITH totals AS (
  SELECT charityCategory, charityName, count(id) AS count, {_AMOUNT} AS amount
  FROM donations WHERE charityName IS NOT NULL GROUP BY charityCategory, charityName
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY charityCategory
      ORDER BY amount DESC NULLS LAST, charityName) AS INTEGER) AS rank FROM totals
)
SELECT charityCategory, rank, charityName, count, amount FROM ranked WHERE rank <= 5"""

LEADING_CATEGORY_PER_DAY = f"""WITH {PARSED}, daily AS (
  SELECT d AS date, charityCategory, count(id) AS count, sum({_CENTS}) AS cents
  FROM parsed WHERE d IS NOT NULL GROUP BY d, charityCategory
), day_total AS (SELECT date, sum(cents) AS day_cents FROM daily GROUP BY date),
ranked AS (
  SELECT daily.*, row_number() OVER (PARTITION BY daily.date ORDER BY cents DESC, charityCategory) AS pos
  FROM daily WHERE charityCategory IS NOT NULL AND cents IS NOT NULL
)
SELECT r.date, charityCategory, count, CAST(cents AS DOUBLE) / 100 AS amount,
       CAST(cents AS DOUBLE) / nullif(day_cents, 0) AS share
FROM ranked r JOIN day_total t ON r.date = t.date WHERE pos = 1"""

CATEGORY_DAILY_RANK = f"""WITH {PARSED}, daily AS (
  SELECT d AS date, charityCategory, {_AMOUNT} AS amount FROM parsed GROUP BY d, charityCategory
)
SELECT date, charityCategory, amount,
       CAST(rank() OVER (PARTITION BY date ORDER BY amount DESC NULLS LAST) AS INTEGER) AS rank
FROM daily"""

LARGEST_DONATIONS = f"""SELECT * FROM (
  SELECT {_COLS}, CAST(rank() OVER (ORDER BY amount DESC) AS INTEGER) AS rank
  FROM donations WHERE amount IS NOT NULL) WHERE rank <= 100"""

HOURLY_ROLLUP = f"""WITH {PARSED}
SELECT 'hour' AS level, d AS date, h AS hour, count(id) AS count, {_AMOUNT} AS amount FROM parsed GROUP BY d, h
UNION ALL
SELECT 'day', d, CAST(NULL AS INTEGER), count(id), {_AMOUNT} FROM parsed GROUP BY d
UNION ALL
SELECT 'all', CAST(NULL AS DATE), CAST(NULL AS INTEGER), count(id), {_AMOUNT} FROM parsed"""

_HOURLY_SLOTS = f"""slots AS (
  SELECT date_trunc('hour', ts) AS hs, count(id) AS n, sum({_CENTS}) AS cents
  FROM parsed WHERE ts IS NOT NULL GROUP BY date_trunc('hour', ts)
), grid AS (
  SELECT unnest(generate_series((SELECT min(hs) FROM slots), (SELECT max(hs) FROM slots),
                                INTERVAL 1 HOUR)) AS hs
)"""

HOURLY_TOTALS_FILLED = f"""WITH {PARSED}, {_HOURLY_SLOTS}
SELECT CAST(grid.hs AS DATE) AS date, CAST(hour(grid.hs) AS INTEGER) AS hour,
       coalesce(n, 0) AS count, CAST(coalesce(cents, 0) AS DOUBLE) / 100 AS amount
FROM grid LEFT JOIN slots ON grid.hs = slots.hs"""

TRAILING_24H_TOTALS = f"""WITH {PARSED}, {_HOURLY_SLOTS}
SELECT CAST(grid.hs AS DATE) AS date, CAST(hour(grid.hs) AS INTEGER) AS hour,
       coalesce(sum(n), 0) AS count_24h, CAST(coalesce(sum(cents), 0) AS DOUBLE) / 100 AS amount_24h
FROM grid LEFT JOIN slots ON slots.hs > grid.hs - INTERVAL 24 HOUR AND slots.hs <= grid.hs
GROUP BY grid.hs"""

SLIDING_HOUR_TOTALS = f"""WITH {PARSED}, starts AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) AS q FROM parsed WHERE ts IS NOT NULL
), windows AS (
  SELECT q - INTERVAL (k * 15) MINUTE AS window_start, id, amount
  FROM starts, range(0, 4) r(k)
)
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end,
       count(id) AS count, {_AMOUNT} AS amount
FROM windows GROUP BY window_start"""

RUNNING_DAILY_TOTALS = f"""WITH {PARSED}, daily AS (
  SELECT d AS date, count(id) AS count, sum({_CENTS}) AS cents FROM parsed WHERE d IS NOT NULL GROUP BY d
)
SELECT date, count, CAST(cents AS DOUBLE) / 100 AS amount,
       CAST(sum(count) OVER (ORDER BY date) AS BIGINT) AS cum_count,
       CAST(sum(cents) OVER (ORDER BY date) AS DOUBLE) / 100 AS cum_amount
FROM daily"""

DONOR_SESSIONS = f"""WITH {PARSED}, gifts AS (
  SELECT donorFirstName, donorLastName, ts, amount FROM parsed
  WHERE donorFirstName IS NOT NULL AND donorLastName IS NOT NULL AND ts IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM gifts WINDOW w AS (PARTITION BY donorFirstName, donorLastName ORDER BY ts)
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY donorFirstName, donorLastName ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM marked
)
SELECT donorFirstName, donorLastName, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS gifts, {_AMOUNT} AS amount
FROM numbered GROUP BY donorFirstName, donorLastName, session"""

MEDIAN_AMOUNT_BY_CATEGORY = """SELECT charityCategory, count(amount) AS n, median(amount) AS median
FROM donations WHERE amount IS NOT NULL GROUP BY charityCategory"""

DUPLICATE_IDS = f"""SELECT id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT {_COLS} FROM donations x WHERE x.id = d.id)) AS versions
FROM donations d WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""

CHARITY_CATEGORY_CONFLICTS = """SELECT charityName, list_sort(list(DISTINCT charityCategory)) AS categories,
       count(*) AS rows
FROM donations WHERE charityName IS NOT NULL AND charityCategory IS NOT NULL
GROUP BY charityName HAVING count(DISTINCT charityCategory) >= 2"""

CHARITY_NAME_VARIANTS = r"""WITH named AS (
  SELECT charityName, lower(regexp_replace(charityName, '^\s+|\s+$', '', 'g')) AS normalized_name
  FROM donations WHERE charityName IS NOT NULL
)
SELECT normalized_name, list_sort(list(DISTINCT charityName)) AS spellings, count(*) AS rows
FROM named GROUP BY normalized_name HAVING count(DISTINCT charityName) >= 2"""

UNPARSEABLE_TIMES = f"""WITH {PARSED}
SELECT dateCompleted, count(*) AS rows FROM parsed WHERE ts IS NULL GROUP BY dateCompleted"""

VALIDATE_DONATIONS = f"""WITH {PARSED}, ids AS (
  SELECT id FROM donations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
)
SELECT rule, failing FROM (
  SELECT 1 AS k, 'id_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS failing FROM parsed
  UNION ALL SELECT 2, 'id_repeated', count(*) FROM donations WHERE id IN (SELECT id FROM ids)
  UNION ALL SELECT 3, 'time_invalid', count(*) FILTER (WHERE ts IS NULL) FROM parsed
  UNION ALL SELECT 4, 'amount_null', count(*) FILTER (WHERE amount IS NULL) FROM parsed
  UNION ALL SELECT 5, 'amount_negative', count(*) FILTER (WHERE amount < 0) FROM parsed
  UNION ALL SELECT 6, 'category_invalid',
    count(*) FILTER (WHERE charityCategory IS NULL OR NOT regexp_full_match(charityCategory, '[A-Z]'))
    FROM parsed
  UNION ALL SELECT 7, 'charity_missing',
    count(*) FILTER (WHERE charityName IS NULL OR regexp_replace(charityName, '\\s', '', 'g') = '')
    FROM parsed
) ORDER BY k"""

_TEXT_STATS = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
       NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, min({c}) AS min_text, max({c}) AS max_text
FROM donations"""
    for c in ["charityName", "charityCategory", "dateCompleted", "donorFirstName", "donorLastName"]
)
PROFILE_COLUMNS = f"""SELECT 'id' AS column_name, count(id) AS count, avg(id) AS mean, stddev_samp(id) AS stddev,
       CAST(min(id) AS DOUBLE) AS min_num, CAST(max(id) AS DOUBLE) AS max_num,
       NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM donations
UNION ALL
SELECT 'amount', count(amount), avg(amount), stddev_samp(amount), min(amount), max(amount), NULL, NULL
FROM donations
UNION ALL {_TEXT_STATS}"""

FETCH_LOCAL_COUNT = r"""SELECT count(*) AS count FROM donation_json WHERE NOT regexp_full_match(line, '\s*')"""

COUNT_ROWS = "SELECT count(*) AS count FROM donations"

GRAND_TOTALS = f"SELECT count(id) AS count, {_AMOUNT} AS amount FROM donations"

EXTRACT_HOUR = f"""WITH {PARSED}
SELECT id, h AS hour FROM parsed"""

EXTRACT_DATE = f"""WITH {PARSED}
SELECT id, d AS date FROM parsed"""

SORT_CHRONOLOGICAL = f"""WITH {PARSED}
SELECT id, d AS date, h AS hour FROM parsed ORDER BY d NULLS FIRST, h NULLS FIRST, id NULLS FIRST"""

MONTHLY_CATEGORY_GROWTH = f"""WITH {PARSED}, monthly AS (
  SELECT charityCategory, date_trunc('month', d) AS m, count(id) AS count, sum({_CENTS}) AS cents
  FROM parsed WHERE d IS NOT NULL GROUP BY charityCategory, date_trunc('month', d)
)
SELECT a.charityCategory, strftime(a.m, '%Y-%m') AS month, a.count,
       CAST(a.cents AS DOUBLE) / 100 AS amount, CAST(b.cents AS DOUBLE) / 100 AS prev_amount,
       CAST(a.cents AS DOUBLE) / nullif(b.cents, 0) - 1 AS change
FROM monthly a LEFT JOIN monthly b
  ON a.charityCategory IS NOT DISTINCT FROM b.charityCategory AND b.m = a.m - INTERVAL 1 MONTH"""

DONOR_RETENTION = f"""WITH {PARSED}, months AS (
  SELECT DISTINCT donorFirstName, donorLastName, date_trunc('month', d) AS m FROM parsed
  WHERE donorFirstName IS NOT NULL AND donorLastName IS NOT NULL AND d IS NOT NULL
)
SELECT strftime(a.m, '%Y-%m') AS month, count(*) AS donors, count(b.m) AS retained,
       CAST(count(b.m) AS DOUBLE) / count(*) AS retention
FROM months a LEFT JOIN months b
  ON a.donorFirstName = b.donorFirstName AND a.donorLastName = b.donorLastName
 AND b.m = a.m + INTERVAL 1 MONTH
GROUP BY a.m"""

UNUSUAL_HOURS = f"""WITH {PARSED},
counts AS (SELECT d, h, count(id) AS n FROM parsed WHERE ts IS NOT NULL GROUP BY d, h),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM counts),
filled AS (SELECT days.d, CAST(hours.h AS INTEGER) AS h, coalesce(n, 0) AS n
  FROM days CROSS JOIN range(24) AS hours(h) LEFT JOIN counts ON counts.d = days.d AND counts.h = hours.h),
compared AS (SELECT f.d, f.h, f.n, count(*) AS dates, avg(e.n) AS expected, stddev_samp(e.n) AS spread
  FROM filled f JOIN filled e ON e.h = f.h AND e.d BETWEEN f.d - 28 AND f.d - 1 GROUP BY f.d, f.h, f.n)
SELECT d AS date, h AS hour, n AS count, expected, (n - expected) / spread AS deviation
FROM compared WHERE dates = 28 AND spread > 0 AND abs((n - expected) / spread) > 3"""

CLEAN_DONATIONS = f"""WITH {PARSED},
tidy AS (SELECT id, amount, ts, nullif(trim(charityName, '{WHITE_SPACE}'), '') AS name,
    CASE WHEN regexp_full_match(trim(charityCategory, '{WHITE_SPACE}'), '[A-Za-z]')
      THEN upper(trim(charityCategory, '{WHITE_SPACE}')) END AS code,
    nullif(trim(donorFirstName, '{WHITE_SPACE}'), '') AS first, nullif(trim(donorLastName, '{WHITE_SPACE}'), '') AS last
  FROM (SELECT DISTINCT {_COLS}, ts FROM parsed)),
names AS (SELECT lower(name) AS k, name AS v FROM tidy WHERE name IS NOT NULL
  GROUP BY k, v QUALIFY row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, v) = 1),
codes AS (SELECT lower(name) AS k, code AS v FROM tidy WHERE name IS NOT NULL AND code IS NOT NULL
  GROUP BY k, v QUALIFY row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, v) = 1),
joined AS (SELECT tidy.*, names.v AS charityName, CASE WHEN name IS NULL THEN code ELSE codes.v END AS charityCategory
  FROM tidy LEFT JOIN names ON names.k = lower(name) LEFT JOIN codes ON codes.k = lower(name))
SELECT id, charityName, charityCategory, g.major_group AS majorGroup, ts AS completedAt, amount,
  first AS donorFirstName, last AS donorLastName
FROM joined LEFT JOIN {_LOOKUP} g ON charityCategory = g.letter"""

# Report name -> reference SQL.
ORACLES: dict[str, str] = {
    "add_date_hour": ADD_DATE_HOUR,
    "amount_bands": AMOUNT_BANDS,
    "category_daily_rank": CATEGORY_DAILY_RANK,
    "category_shares": CATEGORY_SHARES,
    "category_totals": CATEGORY_TOTALS,
    "count_rows": COUNT_ROWS,
    "extract_date": EXTRACT_DATE,
    "extract_hour": EXTRACT_HOUR,
    "grand_totals": GRAND_TOTALS,
    "sort_chronological": SORT_CHRONOLOGICAL,
    "charity_category_conflicts": CHARITY_CATEGORY_CONFLICTS,
    "charity_hourly_totals": CHARITY_HOURLY_TOTALS,
    "charity_name_variants": CHARITY_NAME_VARIANTS,
    "charity_totals": CHARITY_TOTALS,
    "clean_donations": CLEAN_DONATIONS,
    "daily_totals": DAILY_TOTALS,
    "distinct_donations": DISTINCT_DONATIONS,
    "donations_for_charity": DONATIONS_FOR_CHARITY,
    "donor_retention": DONOR_RETENTION,
    "donor_sessions": DONOR_SESSIONS,
    "donor_totals": DONOR_TOTALS,
    "duplicate_ids": DUPLICATE_IDS,
    "fetch_local_count": FETCH_LOCAL_COUNT,
    "hour_of_day_profile": HOUR_OF_DAY_PROFILE,
    "hourly_major_group_pivot": HOURLY_MAJOR_GROUP_PIVOT,
    "hourly_rollup": HOURLY_ROLLUP,
    "hourly_totals": HOURLY_TOTALS,
    "hourly_totals_all_categories": HOURLY_TOTALS_ALL_CATEGORIES,
    "hourly_totals_by_major_group": HOURLY_TOTALS_BY_MAJOR_GROUP,
    "hourly_totals_filled": HOURLY_TOTALS_FILLED,
    "hourly_totals_for_category": HOURLY_TOTALS_FOR_CATEGORY,
    "label_categories": LABEL_CATEGORIES,
    "labeled_category_totals": LABELED_CATEGORY_TOTALS,
    "largest_donations": LARGEST_DONATIONS,
    "leading_category": LEADING_CATEGORY,
    "leading_category_per_day": LEADING_CATEGORY_PER_DAY,
    "major_group_totals": MAJOR_GROUP_TOTALS,
    "median_amount_by_category": MEDIAN_AMOUNT_BY_CATEGORY,
    "monthly_category_growth": MONTHLY_CATEGORY_GROWTH,
    "monthly_category_totals": MONTHLY_CATEGORY_TOTALS,
    "preview_hourly_totals": PREVIEW_HOURLY_TOTALS,
    "profile_columns": PROFILE_COLUMNS,
    "register_donations_view": REGISTER_DONATIONS_VIEW,
    "repeat_donors": REPEAT_DONORS,
    "running_daily_totals": RUNNING_DAILY_TOTALS,
    "sliding_hour_totals": SLIDING_HOUR_TOTALS,
    "top_charities_per_category": TOP_CHARITIES_PER_CATEGORY,
    "trailing_24h_totals": TRAILING_24H_TOTALS,
    "unparseable_times": UNPARSEABLE_TIMES,
    "unusual_hours": UNUSUAL_HOURS,
    "validate_donations": VALIDATE_DONATIONS,
    "weekday_hour_totals": WEEKDAY_HOUR_TOTALS,
    "write_hourly_totals": HOURLY_TOTALS,
    "export_category_totals_json": CATEGORY_TOTALS,
}
