"""Declared schemas for all input tables. All timestamps are in UTC."""

from functools import cache

from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "stores": """
        store_id bigint, store_lat double, store_lon double, store_size bigint,
        store_type string, region string, urban_rural string""",
    "skus": "sku_id bigint, category string, brand string, unit_size bigint, lead_time_days bigint",
    "daily_sales": """
        store_id bigint, sku_id bigint, date date,
        units_sold bigint, revenue double, promo_flag boolean, price double, loaded_at timestamp_ntz""",
    "inventory": """
        store_id bigint, sku_id bigint, date date,
        on_hand_units bigint, incoming_units bigint, stockouts int, loaded_at timestamp_ntz""",
    "disasters": """
        event_id bigint, event_type string, event_start_date date, event_lat double, event_lon double,
        severity bigint, event_end_date date, alert_time date""",
    "topics": "row_index bigint, category string, topic string, updated_date string, blog_link string",
    "blog_posts": """
        post_id bigint, row_index bigint, topic string, body string, source_text string,
        doc_url string, created_at timestamp_ntz, human_verdict int""",
    "faq_pages": "page_id bigint, org_id bigint, product string, updated_at timestamp_ntz, html string",
    "faq_questions": """
        question_id bigint, org_id bigint, product string, asked_at timestamp_ntz, text string,
        tester_page_id bigint, tester_reply string""",
    "glossary": "entry_id bigint, org_id bigint, kind string, term string, detail string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "chat_sessions": """
        conv_id bigint, org_id bigint, started_at timestamp_ntz, tz string, bot_release int,
        turns array<struct<role: string, text: string, ts: timestamp_ntz, confidence: double>>,
        claims array<struct<term: string, detail: string>>,
        outcome string, escalated boolean, escalation_ok boolean, csat int, safety_flag boolean,
        requested_ts timestamp_ntz, slot_id bigint, booking_id bigint, script_id bigint, script_goal string""",
    "clinic_calendar": """
        slot_id bigint, org_id bigint, resource_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz,
        booking_id bigint, channel string, status string""",
}


class SchemaError(ValueError):
    """Raised when an input's columns or types do not match its declared schema."""


@cache
def schema_of(name: str) -> StructType:
    """Return the declared schema of the table ``name``."""
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def validate_schema(name: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in schema_of(name):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
