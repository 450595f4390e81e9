"""Fixed schemas, field orders and names shared by every layer."""

from pyspark.sql import types as T

# Topic names of the two event feeds.
CASE_TOPIC = "support-case-events"
SURVEY_TOPIC = "support-survey-events"

# Status values that the KPIs and the fact treat specially (exact, case-sensitive).
OPEN = "Open"
CLOSED = "Closed"

# The eleven case event fields, in table order.
CASE_FIELDS = [
    "case_no",
    "create_timestamp",
    "last_modified_timestamp",
    "created_employee_key",
    "call_center_id",
    "status",
    "category",
    "sub_category",
    "communication_mode",
    "country_cd",
    "product_code",
]

# Field order of a case event as the producer serialises it.
CASE_MESSAGE_ORDER = [
    "status",
    "category",
    "sub_category",
    "last_modified_timestamp",
    "case_no",
    "create_timestamp",
    "created_employee_key",
    "call_center_id",
    "product_code",
    "country_cd",
    "communication_mode",
]

# Survey fields in table order; scores are q1..q5 in tables and Q1..Q5 on the wire.
SURVEY_FIELDS = ["survey_id", "case_no", "survey_timestamp", "q1", "q2", "q3", "q4", "q5"]
SURVEY_SCORES = ["q1", "q2", "q3", "q5"]
SURVEY_WIRE_FIELDS = ["Q1", "Q2", "Q3", "Q4", "Q5", "case_no", "survey_timestamp", "survey_id"]
SURVEY_WIRE_SCORES = ["Q1", "Q2", "Q3", "Q5"]
# Field order of a survey as the producer serialises it.
SURVEY_MESSAGE_ORDER = ["Q1", "Q3", "Q2", "Q5", "Q4", "case_no", "survey_timestamp", "survey_id"]

CASE_EVENT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in CASE_FIELDS])

SURVEY_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("survey_id", T.StringType()),
        T.StructField("case_no", T.StringType()),
        T.StructField("survey_timestamp", T.StringType()),
        T.StructField("q1", T.IntegerType()),
        T.StructField("q2", T.IntegerType()),
        T.StructField("q3", T.IntegerType()),
        T.StructField("q4", T.StringType()),
        T.StructField("q5", T.IntegerType()),
    ]
)

# Daily tables keep every survey answer as text.
SURVEY_DAILY_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in SURVEY_FIELDS]
    + [T.StructField("row_insertion_dttm", T.TimestampType()), T.StructField("survey_date", T.DateType())]
)

CASE_DAILY_COLUMNS = CASE_FIELDS + ["row_insertion_dttm", "close_date", "create_date"]
SURVEY_DAILY_COLUMNS = SURVEY_FIELDS + ["row_insertion_dttm", "survey_date"]

# Message records as consumed from a topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.LongType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
    ]
)

LANDING_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_time", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

FACT_COLUMNS = CASE_FIELDS + [
    "survey_timestamp",
    "q1",
    "q2",
    "q3",
    "q4",
    "q5",
    "case_close_date",
    "survey_date",
    "case_create_date",
]

MART_COLUMNS = [
    "case_no",
    "create_timestamp",
    "last_modified_timestamp",
    "status",
    "communication_mode",
    "case_close_date",
    "survey_date",
    "case_create_date",
    "priority",
    "priority_details",
    "severity",
    "sla_hours",
    "hours_to_close",
    "employe_first_name",
    "employe_last_name",
    "manager_first_name",
    "manager_last_name",
    "department",
    "brand",
    "commodity_desc",
    "sub_commodity_desc",
    "Support_Process_Feedback",
    "Employee_Conversation_Feedback",
    "Employee_Technical_Feedback",
    "Overall_Feedback",
    "Referral_Feedback",
    "case_open_week",
    "case_open_month",
    "case_open_quarter",
    "case_close_week",
    "case_close_month",
    "case_close_quarter",
    "call_center_vendor",
    "call_center_country",
    "case_country",
]

# Feedback column fed by each survey question.
FEEDBACK_COLUMNS = {
    "Q1": "Support_Process_Feedback",
    "Q2": "Employee_Conversation_Feedback",
    "Q3": "Employee_Technical_Feedback",
    "Q4": "Overall_Feedback",
    "Q5": "Referral_Feedback",
}

# The eight dimensions the mart reads.
DIMENSIONS = [
    "dim_calendar",
    "dim_call_center",
    "dim_category",
    "dim_priority",
    "dim_country",
    "dim_employee",
    "dim_product",
    "dim_question",
]
