"""Edge-case rows for every rule. All are synthetic test data, including the chat turns and malformed markup.

IDs start at 9000, above those in the generated tables that these rows are appended to.
"""

import datetime as dt

from tests.rows import (
    timestamp_at,
    make_chat,
    make_event,
    make_faq_html,
    make_glossary,
    page,
    make_post,
    make_question,
    make_sale,
    make_sku,
    make_slot,
    make_stock,
    make_store,
    topic,
    make_turn,
    make_words,
)

ORG_ID = 9000

STORES = [
    make_store(9000, 0.0, 179.9, region="east"),
    make_store(9001, 89.9, 10.0, store_type="Ünusual"),
    make_store(9002, None, 5.0),
    make_store(9003, 95.0, 200.0),
]
SKUS = [
    make_sku(9000, lead_time_days=5),
    make_sku(9001, "Water", brand="🌊"),
    make_sku(9002, None, brand="\uff5e"),
]
DISASTERS = [
    *[make_event(9000, 0.5, -179.5, alert=20, start=22, end=30, severity=4)] * 3,
    make_event(9001, 1.0, 179.0, alert=20, start=25, end=900_000, severity=None),
    make_event(9002, 88.5, -170.0, alert=-400, start=-390, end=3, severity=9),
    make_event(9003, None, None, alert=-500),
    make_event(9004, 0.0, 179.9, start=40, end=35),
    make_event(9005, 0.0, 179.0, alert=45, severity=-2),
]
DAILY_SALES = [
    *[
        make_sale(
            day,
            40 if 22 <= day <= 30 else day % 5,
            store_id,
            sku_id,
            price=2.5,
            promo_flag=day % 4 == 0,
        )
        for store_id, sku_id in (
            (9000, 9000),
            (9000, 9001),
            (9001, 9000),
            (9002, 9002),
            (9003, 9000),
            (9999, 9000),
        )
        for day in range(-20, 70)
        if day % 9 != 4
    ],
    make_sale(50, None, 9000, 9000, late=3),
    make_sale(24, -6, 9000, 9000, late=200, price=-1.0, revenue=6.004),
    *[make_sale(26, 45, 9000, 9000, late=1, promo_flag=True, price=1.0, revenue=45.01)]
    * 4,
    make_sale(5, 1, 9001, 9999),
    make_sale(0, 0, 9001, 9001),
    make_sale(60, 3, 9001, 9001),
]
INVENTORY = [
    *[
        make_stock(day, day % 7 - 1, 9000, 9000, stockouts=day % 3)
        for day in range(-30, 80)
    ],
    make_stock(23, None, 9000, 9000, late=2),
    make_stock(1, None, 9001, 9002),
    make_stock(1, 7, 9999, 9000),
]

TOPICS = [
    topic(9000, 'Say "hi", then\\ leave\\', updated_date="31/02/2025"),
    topic(
        9001,
        "  two\nlines {topic} %s $1 ",
        category="{category}",
        link="",
        updated_date="29/02/2024",
    ),
    topic(9002, "   ", updated_date="1/2/2025"),
    topic(9003, " " * 201, category=None, updated_date="01/02/2025\n"),
    topic(9004, "🌿" * 200, category="", updated_date=""),
    topic(9005, "🌿" * 201, updated_date=" 01/02/2025"),
    topic(9006, "\t"),
    topic(9007, "Linked by a blank", link=" "),
    topic(9008, ""),
    topic(9009, None, category=None),
    topic(9010, "Twice"),
    topic(9011, "Twice"),
]
BLOG_POSTS = [
    make_post(
        9000, None, source_text="", doc_url="https://docs.example/old", row_index=9010
    ),
    make_post(
        9001,
        "",
        topic="?!",
        doc_url="https://docs.example/new",
        row_index=9010,
        human_verdict=2,
    ),
    make_post(
        9002,
        "# a\r\n####### b\n #c\n#d\r# e\u2028# f\n###### g",
        doc_url="",
        row_index=9010,
        human_verdict=0,
    ),
    make_post(
        9003,
        "Crème BRÛLÉE costs 3.50! Nth, 森雲? Yes",
        topic="creme brûlée COST 森雲 𐐀 ｚ",
        human_verdict=1,
    ),
    make_post(
        9004,
        "a b c d. a b c x y. a b c a b c! no way",
        source_text="A b. C",
        human_verdict=1,
    ),
    make_post(
        9005,
        "a b c d. e f g",
        source_text="",
        doc_url="https://docs.example/kept",
        row_index=9007,
    ),
    make_post(9006, make_words(0, 14)),
    make_post(9007, make_words(0, 12)),
    make_post(9008, make_words(0, 11)),
    make_post(9009, make_words(0, 14).upper().replace(" ", ",\n")),
    make_post(9010, make_words(0, 12)),
    make_post(9011, make_words(0, 4)),
    make_post(9012, make_words(0, 4)),
]

DUPLICATED_QA_PAIR = (
    "How do I reset the Blue Router?",
    "Ask Ada King to reset the Blue Router Team.",
)
FAQ_PAGES = [
    page(
        9000,
        "<p>intro<p>A: stray<br>Q: no answer<BR/>q:\tWhy &amp;lt; 5?<li>more<li>a:<li>because<li>A: so",
        ORG_ID,
    ),
    page(
        9001,
        "<!-- <script> -->Q: x < y<pre>z</pre></script><scripts>\r\nA: &copy;&nbsp; <b\n>b</b> <!-- open",
        ORG_ID,
    ),
    page(
        9002,
        "<STYLE a='b'>Q: hid</Style >Q: ??<div class=x>A: !!</div>Q:\nA: no question<script>left open",
        ORG_ID,
    ),
    *[
        page(
            9003 + i,
            make_faq_html(DUPLICATED_QA_PAIR, DUPLICATED_QA_PAIR),
            ORG_ID,
            product=(None, "net", "Net")[i % 3],
        )
        for i in range(4)
    ],
    page(9010, make_faq_html(("old reset", "gone")), ORG_ID),
    *[page(9010, None, ORG_ID, revised=150)] * 2,
    page(9011, make_faq_html(("moved reset", "here")), ORG_ID),
    page(9011, make_faq_html(("moved reset", "here")), ORG_ID + 1, revised=150),
    page(9012, "", ORG_ID),
    *[
        page(9100 + length, make_words(0, length), ORG_ID)
        for length in (200, 201, 360, 361)
    ],
]
FAQ_QUESTIONS = [
    *[
        make_question(
            9000,
            "reset the blue ROUTER",
            ORG_ID,
            tester_page_id=9004,
            tester_reply="ask ada",
        )
    ]
    * 2,
    make_question(
        9001, "reset the blue router", ORG_ID, product="net", tester_page_id=9010
    ),
    make_question(
        9002, "reset", ORG_ID, product="unheard of", tester_page_id=1, tester_reply=""
    ),
    make_question(9003, None, ORG_ID, tester_page_id=9000, tester_reply="?"),
    make_question(9004, "?!", ORG_ID),
    make_question(9005, "my wifi box: bounce it", ORG_ID, asked=170),
    make_question(
        9006, "Is Ada King in the Blue Router Team, or Lone Wolf?", ORG_ID, asked=170
    ),
    make_question(9007, "reset", ORG_ID + 2),
]
GLOSSARY = make_glossary(
    ORG_ID,
    ("synonym", " WiFi-Box ", "Blue router"),
    ("synonym", "wifi box", "blue router"),
    ("synonym", "bounce", "reset"),
    ("synonym", "reset", "restart"),
    ("synonym", "my", None),
    ("synonym", "--", "never"),
    ("entity", "Blue Router", "system"),
    ("entity", "blue  router", None),
    ("entity", "Blue Router Team", "team"),
    ("entity", "Ada King", "person"),
    ("entity", "Router Ask", "spans two texts"),
    ("entity", "Lone Wolf", "person"),
    ("entity", None, "person"),
    ("clinical", "Chest pain", None),
    ("clinical", "", None),
    ("fact", " Hours", "9 TO 5 "),
    ("fact", "doctor", None),
)

DST_START = dt.datetime(2025, 3, 30, 23, 30)
MONDAY = dt.datetime(2025, 4, 7)
CHAT_SESSIONS = [
    *[
        make_chat(
            9000,
            ORG_ID,
            outcome="confirmed",
            turns=[None, make_turn("CHEST, pain today"), make_turn("chest painter")],
            csat=6,
        )
    ]
    * 2,
    make_chat(
        9001,
        ORG_ID,
        outcome="rescheduled",
        turns=[],
        slot_id=9000,
        booking_id=9000,
        requested_ts=timestamp_at(),
        csat=5,
    ),
    make_chat(
        9002,
        outcome="confirmed",
        turns=[make_turn(None, None, confidence=0.4)],
        slot_id=9000,
        booking_id=9000,
    ),
    make_chat(
        9003,
        outcome="confirmed",
        slot_id=9000,
        requested_ts=timestamp_at(microseconds=1),
        escalated=True,
    ),
    make_chat(
        9004,
        ORG_ID,
        outcome="confirmed",
        turns=[
            make_turn("a", timestamp_at(seconds=9.5), confidence=0.5),
            make_turn("", confidence=None),
        ],
    ),
    make_chat(
        9005,
        ORG_ID,
        claims=[
            {"term": "HOURS ", "detail": "9 to 5"},
            None,
            *[{"term": "doctor", "detail": None}] * 2,
        ],
    ),
    make_chat(
        9006,
        tz="Europe/London",
        turns=[make_turn("next... Monday, or today", DST_START)],
        requested_ts=MONDAY,
    ),
    make_chat(
        9007,
        tz="+05:30",
        turns=[make_turn("tomorrow's"), make_turn("todays next mon")],
        requested_ts=timestamp_at(),
    ),
    make_chat(
        9008,
        turns=[
            make_turn("tomorrow"),
            make_turn("next next friday", None),
            make_turn("today", role="bot"),
        ],
        requested_ts=timestamp_at(),
    ),
    make_chat(
        9009,
        outcome="Confirmed",
        started_at=timestamp_at(days=31, seconds=-1),
        safety_flag=True,
    ),
    make_chat(
        9010,
        script_id=9000,
        script_goal="confirmed",
        outcome="confirmed",
        bot_release=40,
        safety_flag=True,
    ),
    make_chat(9011, script_id=9000, script_goal="confirmed", bot_release=40),
    make_chat(9012, script_id=9001, bot_release=2),
]
CLINIC_CALENDAR = [
    *[make_slot(9000, 9000, 0, 30, 9000)] * 2,
    make_slot(9000, 9001, 0, 30, 9000, status="no_show", channel="bot"),
    make_slot(9000, 9002, 0, 30, 9000, status="cancelled", channel="Bot"),
    make_slot(9001, 9003, 30, 60, 9000),
    make_slot(9002, 9003, 45, 75, 9000),
    make_slot(9003, 9004, 70, 600_000, 9000),
    make_slot(9004, 9005, 500_000, 500_000.00001, 9000),
    make_slot(9005, 9006, 10, 5, 9000),
    make_slot(9006, 9007, 10, None, 9000),
    make_slot(9007, 9008, 0, 30, None),
    make_slot(9008, None, 0, 30, 9000),
    make_slot(9009, 9009, -40_000_000, -20_000_000, 9001),
    make_slot(9010, 9010, -35_000_000, -34_999_990, 9001),
]

EDGE_CASE_ROWS = {
    "stores": STORES,
    "skus": SKUS,
    "disasters": DISASTERS,
    "daily_sales": DAILY_SALES,
    "inventory": INVENTORY,
    "topics": TOPICS,
    "blog_posts": BLOG_POSTS,
    "faq_pages": FAQ_PAGES,
    "faq_questions": FAQ_QUESTIONS,
    "glossary": GLOSSARY,
    "chat_sessions": CHAT_SESSIONS,
    "clinic_calendar": CLINIC_CALENDAR,
}
