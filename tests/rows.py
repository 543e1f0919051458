"""Factory functions for input table rows used in tests."""

import datetime as dt
from collections.abc import Sequence

START = dt.datetime(2025, 1, 1)


def day(number: int) -> dt.date:
    """Return the date ``number`` days after 1 January 2025."""
    return timestamp_at(days=number).date()


def timestamp_at(**offset: float) -> dt.datetime:
    """Return the start of 2025 plus an offset given as ``timedelta`` keyword arguments."""
    return START + dt.timedelta(**offset)


def make_store(
    store_id: int, lat: float | None = 0.0, lon: float | None = 0.0, **overrides
) -> dict:
    return {"store_id": store_id, "store_lat": lat, "store_lon": lon, **overrides}


def make_sku(sku_id: int, category: str | None = "water", **overrides) -> dict:
    return {"sku_id": sku_id, "category": category, **overrides}


def _make_daily_row(number: int, store_id: int, sku_id: int, late: int) -> dict:
    return {
        "store_id": store_id,
        "sku_id": sku_id,
        "date": day(number),
        "loaded_at": timestamp_at(days=number + 1 + late),
    }


def make_sale(
    number: int,
    units: int | None,
    store_id: int = 1,
    sku_id: int = 1,
    late: int = 0,
    **overrides,
) -> dict:
    return {
        **_make_daily_row(number, store_id, sku_id, late),
        "units_sold": units,
        **overrides,
    }


def make_stock(
    number: int,
    on_hand: int | None,
    store_id: int = 1,
    sku_id: int = 1,
    late: int = 0,
    **overrides,
) -> dict:
    return {
        **_make_daily_row(number, store_id, sku_id, late),
        "on_hand_units": on_hand,
        **overrides,
    }


def make_sales_series(daily_units: Sequence[int | None], **kwargs) -> list[dict]:
    return [
        make_sale(day_offset, units, **kwargs)
        for day_offset, units in enumerate(daily_units)
    ]


def make_event(
    event_id: int,
    lat: float | None,
    lon: float | None,
    alert=None,
    start=None,
    end=None,
    severity=3,
) -> dict:
    day_offsets = {
        "alert_time": alert,
        "event_start_date": start,
        "event_end_date": end,
    }
    dates = {
        column: None if offset is None else day(offset)
        for column, offset in day_offsets.items()
    }
    return {
        "event_id": event_id,
        "event_lat": lat,
        "event_lon": lon,
        "severity": severity,
        **dates,
    }


def topic(
    row_index: int,
    text: str | None,
    category: str | None = "Home",
    link: str | None = None,
    **overrides,
) -> dict:
    return {
        "row_index": row_index,
        "category": category,
        "topic": text,
        "blog_link": link,
        **overrides,
    }


def make_post(post_id: int, body: str | None, **overrides) -> dict:
    return {
        "post_id": post_id,
        "row_index": post_id,
        "body": body,
        "created_at": START,
        **overrides,
    }


def make_words(start: int, stop: int) -> str:
    """Return distinct space-separated words numbered from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return " ".join(f"w{i}" for i in range(start, stop))


def page(
    page_id: int, html: str | None, org_id: int = 1, revised: int = 0, **overrides
) -> dict:
    return {
        "page_id": page_id,
        "org_id": org_id,
        "updated_at": timestamp_at(days=revised),
        "html": html,
        **overrides,
    }


def make_faq_html(*pairs: tuple[str, str]) -> str:
    return "".join(
        f"<h3>Q: {question}</h3><p>A: {answer}</p>" for question, answer in pairs
    )


def make_question(
    question_id: int, text: str | None, org_id: int = 1, asked: int = 0, **overrides
) -> dict:
    return {
        "question_id": question_id,
        "org_id": org_id,
        "asked_at": timestamp_at(days=asked, hours=23),
        "text": text,
        **overrides,
    }


def make_glossary(
    org_id: int, *entries: tuple[str, str | None, str | None]
) -> list[dict]:
    return [
        {
            "entry_id": org_id * 1000 + i,
            "org_id": org_id,
            "kind": kind,
            "term": term,
            "detail": detail,
        }
        for i, (kind, term, detail) in enumerate(entries)
    ]


def make_turn(
    text: str | None,
    ts: dt.datetime | None = START,
    role: str = "user",
    confidence: float | None = 0.9,
) -> dict:
    return {"role": role, "text": text, "ts": ts, "confidence": confidence}


def make_chat(conv_id: int, org_id: int = 1, **overrides) -> dict:
    return {
        "conv_id": conv_id,
        "org_id": org_id,
        "started_at": START,
        "bot_release": 1,
        "tz": "UTC",
        **overrides,
    }


def make_slot(
    slot_id: int,
    booking_id: int | None,
    start: float,
    end: float | None,
    resource_id=1,
    **overrides,
) -> dict:
    """Build a calendar slot row, with ``start`` and ``end`` given in minutes after ``START``."""
    timestamps = {
        "start_ts": timestamp_at(minutes=start),
        "end_ts": None if end is None else timestamp_at(minutes=end),
    }
    return {
        "slot_id": slot_id,
        "org_id": 1,
        "resource_id": resource_id,
        "booking_id": booking_id,
        **timestamps,
        **overrides,
    }
