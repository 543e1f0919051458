import datetime as dt
import os

from pyspark import TaskContext

from quaymill.operators.content import publishing
from quaymill.plans.content.jobs import Publisher
from tests.rows import topic
from tests.support import (
    assert_same_rows,
    create_input_df,
    get_physical_plan,
    stopping_before_commit_of,
    collect_sorted_rows,
)

TODAY = dt.date(2025, 3, 4)
TOPIC_SHEET_ROWS = [
    topic(2, "Tea"),
    topic(3, "Tea", link=""),
    topic(4, "No category", category=None),
    topic(5, "  "),
    topic(6, "x" * 201),
    topic(7, "Done", link="kept", updated_date="earlier"),
]


def test_run_reports_status_per_row(spark, tmp_path):
    publisher = Publisher(spark, str(tmp_path))
    result = publisher.run(create_input_df(spark, "topics", TOPIC_SHEET_ROWS), TODAY)
    assert collect_sorted_rows(
        result, "row_index", "status", "stage", "updated_date"
    ) == [
        (2, "completed", None, "04/03/2025"),
        (3, "completed", None, "04/03/2025"),
        (4, "failed", "write", None),
        (5, "skipped", None, None),
        (6, "failed", "doc", None),
        (7, "untouched", None, "earlier"),
    ]
    links = collect_sorted_rows(
        result.filter("status = 'completed'"), "row_index", "blog_link"
    )
    assert (
        links == collect_sorted_rows(publisher.documents.read(), "row_index", "link")
        and links[0][1] != links[1][1]
    )
    assert [
        (row_index, error.split()[0])
        for row_index, error in collect_sorted_rows(publisher.errors.read())
    ] == [(4, "write:"), (6, "doc:")]
    assert collect_sorted_rows(publisher.summary.read()) == [(2, 2, 1)]


def test_interrupted_run_resumes_without_duplicate_writes(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def recording_model(prompt):
        with call_log_path.open("a") as log:
            log.write(f"{prompt}\n")
        return "About tea" if "Topic: Tea" in prompt else None

    sheet = create_input_df(spark, "topics", TOPIC_SHEET_ROWS)
    publisher = Publisher(
        spark, f"{tmp_path}/out", publishing.make_llm_writer(recording_model)
    )
    with stopping_before_commit_of("sheet"):
        publisher.run(sheet, TODAY, budget=1)
    assert not publisher.sheet.exists()
    publisher.run(sheet, TODAY)
    updated_sheet = publisher.sheet.read()
    publisher.run(updated_sheet, TODAY + dt.timedelta(days=1))

    assert call_log_path.read_text().count("Topic: Tea") == 2
    assert collect_sorted_rows(publisher.documents.read(), "row_index", "run") == [
        (2, 1),
        (3, 2),
    ]
    assert_same_rows(publisher.sheet.read(), updated_sheet)


def test_rerun_on_unchanged_export_processes_next_rows_and_preserves_dates(
    spark, tmp_path
):
    publisher = Publisher(spark, str(tmp_path))
    for days in (0, 1):
        publisher.run(
            create_input_df(spark, "topics", TOPIC_SHEET_ROWS[:2]),
            TODAY + dt.timedelta(days),
            budget=1,
        )
    assert collect_sorted_rows(publisher.sheet.read(), "row_index", "updated_date") == [
        (2, "04/03/2025"),
        (3, "05/03/2025"),
    ]


def test_repeatedly_failing_rows_do_not_starve_pending_rows(spark, tmp_path):
    publisher = Publisher(spark, str(tmp_path))
    sheet = create_input_df(spark, "topics", [*TOPIC_SHEET_ROWS[2:4], topic(9, "Good")])
    statuses_by_run = [
        [
            status
            for _, status in collect_sorted_rows(
                publisher.run(sheet, TODAY, 2), "row_index", "status"
            )
        ]
        for _ in range(3)
    ]
    assert statuses_by_run == [
        ["failed", "skipped", "untouched"],
        ["failed", "untouched", "completed"],
        ["failed", "skipped", "untouched"],
    ]


def test_default_writer_and_host_use_no_python_udfs(spark):
    prompts = publishing.render_prompts(
        publishing.get_pending_topics(
            create_input_df(spark, "topics", TOPIC_SHEET_ROWS).repartition(2)
        )
    )
    assert "Python" not in get_physical_plan(
        publishing.publish_drafts(publishing.generate_drafts(prompts))
    )


def test_model_errors_are_isolated_per_row(spark):
    def faulty_model(prompt):
        responses = {
            "good": prompt.upper(),
            "number": 7,
            "broken": "\ud800",
            "nothing": None,
        }
        return responses[prompt]

    texts = ["good", "number", "broken", "?", "nothing"]
    sheet = create_input_df(
        spark, "topics", [topic(i, text) for i, text in enumerate(texts)]
    )
    prompts = publishing.render_prompts(publishing.get_pending_topics(sheet), "{topic}")
    drafts = publishing.generate_drafts(
        prompts, publishing.make_llm_writer(faulty_model)
    )
    assert collect_sorted_rows(
        publishing.publish_drafts(drafts), "row_index", "draft", "status"
    ) == [
        (0, "GOOD", "completed"),
        *[(i, None, "failed") for i in (1, 2, 3)],
        (4, None, "skipped"),
    ]


def test_document_service_provides_links_and_receives_only_valid_drafts(
    spark, tmp_path
):
    def upload(doc_id, title, body):
        return {"Tea": f"https://docs.example/{doc_id}"}.get(title)

    publisher = Publisher(
        spark, str(tmp_path), host=publishing.make_service_publisher(upload)
    )
    for _ in range(2):
        publisher.run(create_input_df(spark, "topics", TOPIC_SHEET_ROWS), TODAY)
    documents = collect_sorted_rows(publisher.documents.read(), "row_index", "doc_id")
    links = [
        (row_index, f"https://docs.example/{doc_id}") for row_index, doc_id in documents
    ]
    unchanged = [(4, None), (5, None), (6, None), (7, "kept")]
    assert (
        collect_sorted_rows(publisher.sheet.read(), "row_index", "blog_link")
        == links + unchanged
    )
    assert collect_sorted_rows(publisher.errors.read())[1:] == [
        (6, "doc: the service gave no link")
    ]


def test_crashed_task_is_retried_without_duplicate_posts(spark, tmp_path):
    def crashing_model(prompt):
        if "topic 30" in prompt and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return prompt

    publisher = Publisher(
        spark, str(tmp_path), publishing.make_llm_writer(crashing_model), writer_tasks=3
    )
    publisher.run(
        create_input_df(spark, "topics", [topic(i, f"topic {i}") for i in range(40)]),
        TODAY,
    )
    assert collect_sorted_rows(publisher.documents.read(), "row_index") == [
        (i,) for i in range(40)
    ]
