"""Declared schemas and fixed vocabularies of the jobs.

Message schemas are declared, never inferred: a producer that sends a field
with the wrong JSON type gets a null for that field, not a changed schema.
"""

from __future__ import annotations

# Broker message columns, as a topic reads back (Kafka source or a dump of it).
MESSAGE_SCHEMA = "topic string, partition int, offset bigint, msg_ts timestamp, value string"
MESSAGE_KEY = ["topic", "partition", "offset"]

# Transaction message fields in message order, with their declared types.
# "double" takes any JSON number, "int" only an integer literal, "string" only a
# JSON string.
TXN_FIELDS: list[tuple[str, str]] = [
    ("fraud_bool", "int"),
    ("income", "double"),
    ("name_email_similarity", "double"),
    ("prev_address_months_count", "double"),
    ("current_address_months_count", "double"),
    ("customer_age", "double"),
    ("days_since_request", "double"),
    ("intended_balcon_amount", "double"),
    ("payment_type", "string"),
    ("zip_count_4w", "double"),
    ("velocity_6h", "double"),
    ("velocity_24h", "double"),
    ("velocity_4w", "double"),
    ("bank_branch_count_8w", "double"),
    ("date_of_birth_distinct_emails_4w", "double"),
    ("employment_status", "string"),
    ("credit_risk_score", "double"),
    ("email_is_free", "int"),
    ("housing_status", "string"),
    ("phone_home_valid", "int"),
    ("phone_mobile_valid", "int"),
    ("bank_months_count", "double"),
    ("has_other_cards", "int"),
    ("proposed_credit_limit", "double"),
    ("foreign_request", "int"),
    ("source", "string"),
    ("session_length_in_minutes", "double"),
    ("device_os", "string"),
    ("keep_alive_session", "int"),
    ("device_distinct_emails_8w", "double"),
    ("device_fraud_count", "double"),
    ("month", "int"),
    ("event_time", "double"),
    ("source_id", "string"),
    ("user_id", "string"),
    ("device_id", "string"),
]
TXN_FIELD_NAMES = [name for name, _ in TXN_FIELDS]
TXN_FIELD_TYPES = dict(TXN_FIELDS)

# The 31 model features, from income to month, in model order.
MODEL_FEATURES = TXN_FIELD_NAMES[1:32]
# The six categorical features; the other 25 are numeric.
CATEGORICAL_FEATURES = ["payment_type", "employment_status", "housing_status",
                        "source", "device_os", "month"]
NUMERIC_FEATURES = [f for f in MODEL_FEATURES if f not in CATEGORICAL_FEATURES]

# Camera frame message fields.
FRAME_FIELDS: list[tuple[str, str]] = [
    ("camera_id", "string"),
    ("timestamp", "double"),
    ("video_name", "string"),
    ("frame_id", "int"),
    ("frame_data", "string"),
]

# Vehicle classes counted by default.
VEHICLE_CLASSES = ["car", "bus", "truck", "motorbike"]

# Review aspects in report order, with the column of the labelled review file
# that holds each one's label.
ASPECTS: list[tuple[str, str]] = [
    ("Price", "price"),
    ("Shipping", "shipping"),
    ("Outlook", "outlook"),
    ("Quality", "quality"),
    ("Size", "size"),
    ("Shop_Service", "shop_service"),
    ("General", "general"),
    ("Others", "others"),
]
ASPECT_NAMES = [a for a, _ in ASPECTS]

# Keyword lexicon of the review sentiment labeller (Vietnamese shop reviews).
POSITIVE_KEYWORDS = ["tốt", "đẹp", "ổn", "oke", "ok", "tuyệt", "hài lòng", "nhanh",
                     "nhiệt tình", "đúng mô tả"]
NEGATIVE_KEYWORDS = ["tệ", "chậm", "mùi", "không", "kém", "sơ sài", "thất vọng",
                     "không như mong"]
# Model id stamped on keyword verdicts.
KEYWORD_MODEL_ID = "best_absa_hardshare.pt"
