"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import datetime as dt
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from quaymill.plans.clinic import jobs as clinic
from quaymill.plans.content import jobs as content
from quaymill.plans.faq import jobs as faq
from quaymill.plans.knowledge import jobs as knowledge
from quaymill.plans.retail import jobs as retail
from quaymill.plans.surge import jobs as surge
from quaymill.plans.vectors import jobs as vectors
from quaymill.session import build_session
from quaymill.streaming.activity import announce_sessions, track_activity
from quaymill.streaming.clinic import monitor_chatbot, watch_calendar
from quaymill.streaming.content import publish_arriving_topics
from quaymill.streaming.faq import answer_arriving_questions
from quaymill.streaming.retail import notify_stores, track_surges

JOBS = (
    retail.ingest_feeds,
    retail.upsert_sales,
    retail.build_feature_table,
    retail.refresh_feature_table,
    retail.refresh_alert_features,
    surge.prepare_training_tables,
    surge.train_and_evaluate,
    surge.choose_operating_point,
    surge.train_and_calibrate,
    surge.backtest,
    surge.train_for_forecasting,
    surge.forecast,
    content.draft_posts,
    content.publish_posts,
    content.restore_links,
    content.review_posts,
    content.draw_audit_sample,
    content.predict_verdicts,
    faq.build_index,
    faq.refresh_index,
    faq.build_passage_index,
    faq.search_passages,
    faq.build_approximate_index,
    faq.search_approximately,
    faq.answer_questions,
    faq.answer_with_refinements,
    faq.evaluate_answers,
    faq.repair_spelling,
    faq.answer_after_rewriting,
    faq.measure_rewriting,
    faq.learn_reranker,
    faq.find_neighbours,
    faq.build_graph,
    faq.answer_from_graph,
    faq.extract_graph,
    knowledge.train_entity_tagger,
    knowledge.validate_entity_tagger,
    knowledge.tag_entities,
    knowledge.divide_graph,
    knowledge.summarise_communities,
    knowledge.answer_from_communities,
    knowledge.search_graph,
    vectors.train_vector_index,
    vectors.update_vector_index,
    vectors.measure_index_drift,
    vectors.retrain_vector_index,
    vectors.measure_vector_index,
    vectors.search_vector_index,
    clinic.write_scorecard,
    clinic.audit_conversations,
    clinic.check_slots,
    clinic.audit_readbacks,
    clinic.offer_open_slots,
    clinic.train_intent_guard,
    clinic.guard_turns,
    clinic.estimate_bot_effect,
    track_surges,
    notify_stores,
    publish_arriving_topics,
    answer_arriving_questions,
    monitor_chatbot,
    watch_calendar,
    track_activity,
    announce_sessions,
)


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a parameter's type annotation."""
    if isinstance(annotation, UnionType):
        return _get_argparse_kwargs(get_args(annotation)[0])
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is Callable:
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation in (dt.date, dt.datetime):
        return {
            "type": annotation.fromisoformat,
            "metavar": f"ISO_{annotation.__name__.upper()}",
        }
    if is_dataclass(annotation):
        return {
            "type": lambda json_str: annotation(**json.loads(json_str)),
            "metavar": "JSON",
        }
    return {"type": annotation}


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its job function in the ``job`` attribute."""
    parser = argparse.ArgumentParser(
        prog="quaymill", description="Run one job on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        summary = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_get_argparse_kwargs(parameter.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run the job named on the command line."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    num_rows = options.pop("show")
    result = job(build_session(f"quaymill {job.__name__}", master), **options)
    if num_rows and isinstance(result, DataFrame):
        result.show(num_rows, truncate=60)
