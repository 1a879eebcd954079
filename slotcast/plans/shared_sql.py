"""Common table expressions shared by the jobs' SQL queries. All use DuckDB SQL and assume the default months."""

SLOTS_CTE = """
slots AS (
    SELECT work_date, post_id, periods, date_trunc('month', work_date)::DATE AS month_start,
           coalesce(sum(amount), 0)::BIGINT AS amount, count(*) AS source_rows
    FROM volume_history
    WHERE work_date IS NOT NULL AND post_id IS NOT NULL AND periods IS NOT NULL
    GROUP BY ALL)"""

DAYS_CTE = f"""{SLOTS_CTE},
days AS (
    SELECT work_date, post_id, month_start, count(*) AS slots, sum(amount)::BIGINT AS amount FROM slots GROUP BY ALL)"""

CALENDAR_CTE = """
calendar AS (
    SELECT orig_dt AS work_date, wkd_typ_cd AS day_type,
           CASE wkd_typ_cd WHEN 'WN' THEN 0 WHEN 'SN' THEN 1 WHEN 'NH' THEN 2 WHEN 'SS' THEN 3 WHEN 'WS' THEN 4
           END AS wkd
    FROM work_calendar)"""

TYPED_SLOTS_CTE = f"""{SLOTS_CTE}, {CALENDAR_CTE},
typed_slots AS (SELECT * FROM slots JOIN calendar USING (work_date) WHERE wkd IS NOT NULL)"""

TYPED_DAYS_CTE = f"""{DAYS_CTE}, {CALENDAR_CTE},
typed_days AS (SELECT * FROM days JOIN calendar USING (work_date) WHERE wkd IS NOT NULL)"""

LAG_COLUMNS = "month_1, month_2, month_3, month_4, month_5, month_6"

TREND_CTE = f"""{SLOTS_CTE}, {CALENDAR_CTE},
past AS (SELECT * FROM slots JOIN calendar USING (work_date) WHERE work_date < DATE '2020-12-01'),
future AS (
    SELECT *, DATE '2020-12-01' AS month_start FROM slot_template JOIN calendar USING (work_date)
    WHERE work_date BETWEEN DATE '2020-12-01' AND DATE '2020-12-31'),
levels AS (
    SELECT month_start, (sum(amount) // count(*))::BIGINT AS month_0 FROM past GROUP BY ALL
    UNION ALL SELECT DATE '2020-12-01', 0),
trend AS (
    SELECT *, {", ".join(f"lag(month_0, {lag}) OVER months AS month_{lag}" for lag in range(1, 7))}
    FROM levels WINDOW months AS (ORDER BY month_start)),
history_rows AS (SELECT * FROM past JOIN trend USING (month_start) WHERE wkd IS NOT NULL AND month_6 IS NOT NULL),
horizon_rows AS (SELECT * FROM future JOIN trend USING (month_start))"""

INTEGER_SLOTS_CTE = """
whole_slots AS (
    SELECT run_id, work_date, post_id, periods,
           CASE WHEN isfinite(amount) AND amount < 2 ** 63 THEN trunc(greatest(amount, 0))::BIGINT END AS amount
    FROM raw_predictions)"""

DAILY_FORECASTS_CTE = f"""{INTEGER_SLOTS_CTE},
daily_forecasts AS (
    SELECT run_id, work_date, post_id, coalesce(sum(amount), 0)::BIGINT AS amount FROM whole_slots GROUP BY ALL)"""

PREDICTION_PAIRS_CTE = f"""{SLOTS_CTE},
pairs AS (
    SELECT run_id, work_date, post_id, periods, slots.amount AS y, raw_predictions.amount AS p
    FROM raw_predictions JOIN slots USING (work_date, post_id, periods) WHERE isfinite(raw_predictions.amount))"""

HAS_VOLUME_KEY = "work_date IS NOT NULL AND post_id IS NOT NULL AND biz_type IS NOT NULL AND periods IS NOT NULL"

LATEST_UPDATES_CTE = f"""
winners AS (
    SELECT work_date, post_id, biz_type, periods, update_id, withdrawn IS TRUE AS withdrawn,
           CASE WHEN withdrawn IS NOT TRUE THEN coalesce(amount, 0) END AS amount
    FROM volume_updates WHERE {HAS_VOLUME_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY work_date, post_id, biz_type, periods ORDER BY received_at DESC, update_id DESC) = 1)"""

VALIDATED_LINES_CTE = r"""
split_lines AS (
    SELECT *, regexp_replace(regexp_replace(line_text, '\A\x{FEFF}', ''), '\r\z', '') AS body,
           string_split(body, ',') AS f
    FROM volume_lines),
judged_lines AS (
    SELECT *, try_strptime(f[1], '%Y/%m/%d')::DATE AS work_date,
           CASE WHEN body IN ('', 'date,post_id,biz_type,periods,amount') THEN 'skipped'
                WHEN len(f) <> 5 THEN 'field_count'
                WHEN f[1] NOT SIMILAR TO '[1-9][0-9]{3}/[0-9]{1,2}/[0-9]{1,2}' OR work_date IS NULL THEN 'date'
                WHEN f[2] = '' THEN 'post_id'
                WHEN f[4] NOT SIMILAR TO '0?[1-9]|[1-3][0-9]|4[0-8]' THEN 'periods'
                WHEN f[5] NOT SIMILAR TO '(-?[0-9]{1,18})?' THEN 'amount'
                ELSE 'accepted' END AS outcome
    FROM split_lines)"""

# Error metrics, where y is the actual volume and p is the prediction.
MSE = "avg((y - p) ** 2)"
SMOOTHED_MAPE = "100 * avg(abs((y - p) / nullif(y + 1, 0)))"


def z_score(column: str, stats_table: str) -> str:
    """The column scaled by its mean and sample deviation in the table `among`; 0 where that is undefined."""
    stddev = f"(SELECT stddev_samp({column}) FROM {stats_table} HAVING min({column}) < max({column}))"
    return f"coalesce(({column} - (SELECT avg({column}) FROM {stats_table})) / {stddev}, 0)"


def z_scores(columns: list[str], stats_table: str) -> str:
    """Build a SQL list with one `z_score` expression per column."""
    return f"[{', '.join(z_score(column, stats_table) for column in columns)}]"
