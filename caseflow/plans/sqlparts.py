"""Shared DuckDB fragments for the reference SQL of the reports."""

# Date in the first ten characters of a text, when it is a real yyyy-MM-dd date.
def date_prefix_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches(substr({c}, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END")


# Timestamp text (space or T, optional fraction) as TIMESTAMP, else NULL.
def ts_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?$') "
            f"THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END")


# Whole hours between two timestamp texts, truncated toward zero.
def hours_sql(a: str, b: str) -> str:
    return f"CAST(trunc(date_diff('microsecond', {ts_sql(a)}, {ts_sql(b)}) / 3600000000.0) AS INTEGER)"


def clean_sql(c: str) -> str:
    return f"replace(replace(replace({c}, chr(10), ''), chr(13), ''), chr(1), '')"


CASE_COLS = ("case_no, create_timestamp, last_modified_timestamp, created_employee_key, call_center_id, status, "
             "category, sub_category, communication_mode, country_cd, product_code")

# Backfilled daily case rows (dates by prefix).
CASE_DAILY_CTE = f"""case_daily AS (
  SELECT {CASE_COLS},
         {date_prefix_sql('last_modified_timestamp')} AS close_date,
         {date_prefix_sql('create_timestamp')} AS create_date
  FROM case_history)"""

# Backfilled daily survey rows (delimiters removed, scores as text).
SURVEY_DAILY_CTE = f"""survey_daily AS (
  SELECT {clean_sql('survey_id')} AS survey_id, {clean_sql('case_no')} AS case_no,
         {clean_sql('survey_timestamp')} AS survey_timestamp,
         CAST(q1 AS VARCHAR) AS q1, CAST(q2 AS VARCHAR) AS q2, CAST(q3 AS VARCHAR) AS q3,
         {clean_sql('q4')} AS q4, CAST(q5 AS VARCHAR) AS q5,
         {date_prefix_sql(clean_sql('survey_timestamp'))} AS survey_date
  FROM survey_history)"""

# One row per case: deciding event with its first survey when Closed.
FACT_CTES = f"""{CASE_DAILY_CTE},
{SURVEY_DAILY_CTE},
decided AS (
  SELECT * FROM case_daily
  QUALIFY row_number() OVER (PARTITION BY case_no ORDER BY status ASC NULLS FIRST,
      last_modified_timestamp DESC NULLS LAST, create_timestamp ASC NULLS FIRST,
      created_employee_key ASC NULLS FIRST, call_center_id ASC NULLS FIRST, category ASC NULLS FIRST,
      sub_category ASC NULLS FIRST, communication_mode ASC NULLS FIRST, country_cd ASC NULLS FIRST,
      product_code ASC NULLS FIRST) = 1),
first_survey AS (
  SELECT * FROM survey_daily
  QUALIFY row_number() OVER (PARTITION BY case_no ORDER BY survey_timestamp ASC NULLS FIRST,
      survey_id ASC NULLS FIRST, q1 ASC NULLS FIRST, q2 ASC NULLS FIRST, q3 ASC NULLS FIRST,
      q4 ASC NULLS FIRST, q5 ASC NULLS FIRST) = 1),
fact AS (
  SELECT d.case_no, d.create_timestamp, d.last_modified_timestamp, d.created_employee_key, d.call_center_id,
         d.status, d.category, d.sub_category, d.communication_mode, d.country_cd, d.product_code,
         s.survey_timestamp, s.q1, s.q2, s.q3, s.q4, s.q5,
         d.close_date AS case_close_date, s.survey_date, d.create_date AS case_create_date
  FROM decided d LEFT JOIN first_survey s ON d.case_no = s.case_no AND d.status = 'Closed')"""


def _range_lo(c):
    return f"CASE WHEN response_type = 'Scale' THEN TRY_CAST(string_split({c}, '-')[1] AS INTEGER) END"


def _range_hi(c):
    return f"CASE WHEN response_type = 'Scale' THEN TRY_CAST(string_split({c}, '-')[2] AS INTEGER) END"


BOUNDS_SELECT = f"""SELECT question_id,
  {_range_lo('negative_response_range')} AS negative_lo, {_range_hi('negative_response_range')} AS negative_hi,
  {_range_lo('neutral_response_range')} AS neutral_lo, {_range_hi('neutral_response_range')} AS neutral_hi,
  {_range_lo('positive_response_range')} AS positive_lo, {_range_hi('positive_response_range')} AS positive_hi
FROM dim_question"""


def label_sql(score: str, q: str) -> str:
    b = f"(SELECT * FROM bounds WHERE question_id = '{q}')"
    s = f"TRY_CAST({score} AS INTEGER)"
    return (f"CASE WHEN {s} BETWEEN {b.replace('*', 'negative_lo')} AND {b.replace('*', 'negative_hi')} THEN 'Negative' "
            f"WHEN {s} BETWEEN {b.replace('*', 'neutral_lo')} AND {b.replace('*', 'neutral_hi')} THEN 'Neutral' "
            f"WHEN {s} BETWEEN {b.replace('*', 'positive_lo')} AND {b.replace('*', 'positive_hi')} THEN 'Positive' END")


def q4_label_sql(c: str) -> str:
    return f"CASE WHEN {c} = 'N' THEN 'Negative' WHEN {c} = 'Y' THEN 'Positive' END"


MART_CTES = f"""{FACT_CTES},
bounds AS ({BOUNDS_SELECT}),
mart AS (
  SELECT f.case_no, f.create_timestamp, f.last_modified_timestamp, f.status, f.communication_mode,
         f.case_close_date, f.survey_date, f.case_create_date,
         c.priority, p.priority AS priority_details, p.severity, CAST(p.sla AS INTEGER) AS sla_hours,
         CASE WHEN f.status = 'Closed' THEN {hours_sql('f.create_timestamp', 'f.last_modified_timestamp')} END AS hours_to_close,
         e.first_name AS employe_first_name, e.last_name AS employe_last_name,
         m.first_name AS manager_first_name, m.last_name AS manager_last_name,
         pr.department, pr.brand, pr.commodity_desc, pr.sub_commodity_desc,
         {label_sql('f.q1', 'Q1')} AS Support_Process_Feedback,
         {label_sql('f.q2', 'Q2')} AS Employee_Conversation_Feedback,
         {label_sql('f.q3', 'Q3')} AS Employee_Technical_Feedback,
         {q4_label_sql('f.q4')} AS Overall_Feedback,
         {label_sql('f.q5', 'Q5')} AS Referral_Feedback,
         co.week_name AS case_open_week, co.month_name AS case_open_month, co.quarter_name AS case_open_quarter,
         cc.week_name AS case_close_week, cc.month_name AS case_close_month, cc.quarter_name AS case_close_quarter,
         ce.call_center_vendor, cn.name AS call_center_country, kn.name AS case_country
  FROM fact f
  LEFT JOIN dim_category c ON f.category = c.category_key AND f.sub_category = c.sub_category_key
  LEFT JOIN dim_priority p ON c.priority = p.priority_key
  LEFT JOIN dim_employee e ON f.created_employee_key = e.emp_key
  LEFT JOIN dim_employee m ON e.manager = m.emp_key
  LEFT JOIN dim_product pr ON f.product_code = pr.product_id
  LEFT JOIN dim_calendar co ON f.case_create_date = co.calendar_date
  LEFT JOIN dim_calendar cc ON f.case_close_date = cc.calendar_date
  LEFT JOIN dim_call_center ce ON f.call_center_id = ce.call_center_id
  LEFT JOIN dim_country cn ON ce.country = upper(cn.alpha_2)
  LEFT JOIN dim_country kn ON f.country_cd = upper(kn.alpha_2))"""
