"""Generate drafts from the editorial topic sheet, publish them as documents and write back their links."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymill.functions.backends import LanguageModel, call_backend
from quaymill.functions.dates import SHEET_DATE_FORMAT, parse_sheet_date
from quaymill.functions.text import fill_template, is_non_empty

PostWriter = Callable[[Column, Column, Column], Column]
"""Maps a row's category, topic and prompt to a struct with the post as ``text``, or an ``error`` on failure."""

PostPublisher = Callable[[Column, Column, Column], Column]
"""Maps a document's id, title and body to a struct with its link as ``text``, or an ``error`` on failure."""

# The writing prompt, and the placeholder post used when no model is configured.
WRITING_PROMPT = (
    "Write a ~700-word blog post. Category: {category}. Topic: {topic}. "
    "Include a title, intro, 3-4 sections, conclusion."
)
PLACEHOLDER_POST = "# {topic}\n\n[{category}] Full ~700 word blog body here..."

MAX_TITLE_LENGTH = 200
STATUSES = ("completed", "failed", "skipped")


def placeholder_writer(category: Column, topic: Column, prompt: Column) -> Column:
    """Default writer that needs no model. Returns an error for a null category and empty text for a blank topic."""
    post = F.when(F.trim(topic) == "", "").otherwise(
        fill_template(PLACEHOLDER_POST, category=category, topic=topic)
    )
    error = F.when(category.isNull(), "the topic has no category")
    return F.struct(F.when(error.isNull(), post).alias("text"), error.alias("error"))


def make_llm_writer(model: LanguageModel) -> PostWriter:
    """Create a writer that sends the prompt to a language model."""
    return lambda category, topic, prompt: call_backend(model, prompt)


def table_host(doc_id: Column, title: Column, body: Column) -> Column:
    """Default publisher that needs no external service. The link references a row of the documents table."""
    error = F.when(
        F.length(title) > MAX_TITLE_LENGTH,
        f"the title is over {MAX_TITLE_LENGTH} characters long",
    )
    return F.struct(
        F.concat(F.lit("doc://"), doc_id).alias("text"), error.alias("error")
    )


def make_service_publisher(upload: Callable[[str, str, str], str]) -> PostPublisher:
    """Create a publisher that gets each link from ``upload(doc_id, title, body)``. Retries reuse the same id."""

    def upload_draft(doc_id: str, title: str, body: str | None) -> str | None:
        if not body:
            return None
        if not (link := upload(doc_id, title, body)):
            raise ValueError("the service gave no link")
        return link

    return lambda doc_id, title, body: call_backend(upload_draft, doc_id, title, body)


def validate_sheet_dates(sheet: DataFrame) -> DataFrame:
    """Parse ``updated_date`` into ``updated_on`` and flag non-empty values that fail to parse as ``bad_date``."""
    return sheet.withColumn(
        "updated_on", parse_sheet_date(F.col("updated_date"))
    ).withColumn(
        "bad_date", is_non_empty("updated_date") & F.col("updated_on").isNull()
    )


def is_pending() -> Column:
    """Return whether a sheet row has a topic and no link."""
    return is_non_empty("topic") & ~is_non_empty("blog_link")


def get_pending_topics(sheet: DataFrame) -> DataFrame:
    """Return the rows that still need a post."""
    return sheet.filter(is_pending()).select("row_index", "category", "topic")


def select_next_batch(pending: DataFrame, batch_size: int) -> DataFrame:
    """Return the first ``batch_size`` pending rows in sheet order, numbered by ``queue_position``."""
    position = F.row_number().over(Window.orderBy("row_index")).alias("queue_position")
    return (
        pending.orderBy("row_index")
        .limit(batch_size)
        .select("row_index", position, "category", "topic")
    )


def select_least_attempted(
    pending: DataFrame, failed_attempts: DataFrame, batch_size: int
) -> DataFrame:
    """Return the ``batch_size`` pending rows with the fewest ``failed_attempts`` per ``doc_id``, ties in sheet order.

    A row that keeps failing moves to the back of the queue, but is still retried once the others are done.
    """
    with_attempts = pending.withColumn("doc_id", document_id()).join(
        failed_attempts.groupBy("doc_id").count(), "doc_id", "left"
    )
    return (
        with_attempts.orderBy(F.asc_nulls_first("count"), "row_index")
        .limit(batch_size)
        .select(*pending.columns)
    )


def render_prompts(pending: DataFrame, template: str = WRITING_PROMPT) -> DataFrame:
    """Add each row's writing ``prompt``."""
    return pending.withColumn(
        "prompt",
        fill_template(template, category=F.col("category"), topic=F.col("topic")),
    )


def generate_drafts(
    prompts: DataFrame, writer: PostWriter = placeholder_writer
) -> DataFrame:
    """Generate a ``draft`` for each row, recording writer failures in ``failed`` and ``error``."""
    return prompts.withColumn(
        "reply", writer(F.col("category"), F.col("topic"), F.col("prompt"))
    ).select(
        "row_index",
        "topic",
        F.col("reply.text").alias("draft"),
        F.col("reply.error").isNotNull().alias("failed"),
        F.concat(F.lit("write: "), "reply.error").alias("error"),
    )


def document_id() -> Column:
    """Return a deterministic document key for a sheet row, which keeps reruns idempotent."""
    return F.sha2(F.concat_ws(":", "row_index", "topic"), 256)


def publish_drafts(
    drafts: DataFrame, publisher: PostPublisher = table_host
) -> DataFrame:
    """Publish each draft and add its ``status``, with ``stage`` and ``error`` on failure or ``link`` on success."""
    publish_failed = is_non_empty("draft") & F.col("hosted.error").isNotNull()
    stage = F.when(F.col("failed"), "write").when(publish_failed, "doc")
    status = (
        F.when(stage.isNotNull(), "failed")
        .when(is_non_empty("draft"), "completed")
        .otherwise("skipped")
    )
    error = F.when(publish_failed, F.concat(F.lit("doc: "), "hosted.error")).otherwise(
        F.col("error")
    )
    link = F.when(status == "completed", F.col("hosted.text"))
    return (
        drafts.withColumn("doc_id", document_id())
        .withColumn(
            "hosted", publisher(F.col("doc_id"), F.col("topic"), F.col("draft"))
        )
        .withColumns({"status": status, "stage": stage, "error": error, "link": link})
        .drop("failed", "hosted")
    )


def to_document_rows(outcomes: DataFrame) -> DataFrame:
    """Convert the completed drafts to the documents table schema."""
    completed = outcomes.filter(F.col("status") == "completed")
    return completed.select(
        "doc_id",
        "row_index",
        F.col("topic").alias("title"),
        F.col("draft").alias("body"),
        "link",
    )


def build_error_log(outcomes: DataFrame) -> DataFrame:
    """Return the row index and error message of every failure."""
    return outcomes.filter(F.col("status") == "failed").select("row_index", "error")


def summarise_run(outcomes: DataFrame) -> DataFrame:
    """Return a single row with the completed, failed and skipped counts."""
    return outcomes.agg(
        *[F.count_if(F.col("status") == status).alias(status) for status in STATUSES]
    )


def get_latest_post_links(posts: DataFrame) -> DataFrame:
    """Return the latest ``link`` for each sheet row, ignoring posts without one."""
    latest_url = F.max_by("doc_url", F.struct("created_at", "post_id"))
    return (
        posts.filter(is_non_empty("doc_url"))
        .groupBy("row_index")
        .agg(latest_url.alias("link"))
    )


def write_back_links(
    sheet: DataFrame, links: DataFrame, run_date: dt.date
) -> DataFrame:
    """Set the link and run date on the pending sheet rows found in ``links``, and mark them ``changed``."""
    changed = is_pending() & F.col("link").isNotNull()
    formatted_date = F.date_format(F.lit(run_date), SHEET_DATE_FORMAT)
    return sheet.join(links.select("row_index", "link"), "row_index", "left").select(
        "row_index",
        "category",
        "topic",
        F.when(changed, formatted_date)
        .otherwise(F.col("updated_date"))
        .alias("updated_date"),
        F.when(changed, F.col("link")).otherwise(F.col("blog_link")).alias("blog_link"),
        changed.alias("changed"),
    )


def backfill_links(sheet: DataFrame, previous_sheet: DataFrame) -> DataFrame:
    """Backfill the link and date of pending rows from ``previous_sheet``, joining on row index and topic."""
    backfill_cols = ("updated_date", "blog_link")
    previous_values = previous_sheet.select(
        "row_index", "topic", F.struct(*backfill_cols).alias("known")
    )
    should_backfill = is_pending() & F.col("known").isNotNull()
    updates = {
        name: F.when(should_backfill, F.col("known")[name]).otherwise(F.col(name))
        for name in backfill_cols
    }
    return (
        sheet.join(previous_values, ["row_index", "topic"], "left")
        .withColumns(updates)
        .select(*sheet.columns)
    )
