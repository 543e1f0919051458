"""Fuzz the text rules against character-by-character reference implementations, using random edge-case fragments."""

import hashlib
import itertools
import random
import time
import unicodedata

import pytest

from quaymill.operators.content import quality
from quaymill.operators.faq import chunking
from tests.rows import page, make_post
from tests.support import create_input_df, collect_sorted_rows

PROSE_FRAGMENTS = [
    *"aeybK7 .!?\n\r\t#_-'ÉİΟΣ森\u0301\u2028\x85²𐐀🌿",
    " ab",
    " ab",
    " cd",
    "\n## ",
]
MARKUP_FRAGMENTS = [
    *[
        "<p>",
        "</P >",
        "<br/>",
        "<li x='1'>",
        "<h7>",
        "<pre>",
        "<b\n>",
        "<!x>",
        "</>",
        "<",
        ">",
        "<3",
    ],
    *["<!--", "-->", "<script>", "</SCRIPT>", "<style a>", "</style>", "<scripted>"],
    *["<script ", "</script ", "\x01", "\x01b"],
    *[
        "&amp;",
        "&lt;",
        "lt;",
        "&nbsp;",
        "&#39;",
        "&AMP;",
        " ",
        "\t",
        "\r",
        "\n",
        "\xa0",
        " ",
        "x",
        "Été",
    ],
    *["\nQ:", "<p>q: ", "\nA:", "<br>a: ", "Q:", "A:"] * 2,
]
HTML_ENTITIES = {
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
}
BLOCK_TAGS = {"p", "div", "br", "li", "h1", "h2", "h3", "h4", "h5", "h6"}


def generate_random_texts(fragments, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]


def find_character_runs(text, predicate):
    return [
        "".join(run) for is_match, run in itertools.groupby(text, predicate) if is_match
    ]


def tokenize_words(text):
    return [
        run.lower()
        for run in find_character_runs(
            text, lambda character: unicodedata.category(character)[0] in "LN"
        )
    ]


def build_trigrams(words):
    return set(zip(words, words[1:], words[2:]))


def test_post_quality_metrics_match_reference(spark):
    bodies = generate_random_texts(PROSE_FRAGMENTS, 1)
    topics = generate_random_texts(PROSE_FRAGMENTS, 2)
    rows = [
        make_post(n, body, topic=topics[n], source_text=body[n % 40 :])
        for n, body in enumerate(bodies)
    ]
    for row in quality.compute_quality_metrics(
        create_input_df(spark, "blog_posts", rows)
    ).collect():
        words, source_trigrams = tokenize_words(row.body), build_trigrams(
            tokenize_words(row.source_text)
        )
        sentences = [
            tokenize_words(segment)
            for segment in find_character_runs(
                row.body, lambda character: character not in ".!?\n"
            )
        ]
        statement_trigrams = [
            build_trigrams(sentence) for sentence in sentences if len(sentence) >= 3
        ]
        heading_prefixes = tuple("#" * level + " " for level in range(1, 7))
        assert row.word_count == len(words)
        assert row.heading_count == sum(
            line.startswith(heading_prefixes) for line in row.body.split("\n")
        )
        assert row.sentences == sum(map(bool, sentences))
        assert row.syllables == sum(
            len(find_character_runs(word, "aeiouy".__contains__)) or 1 for word in words
        )
        assert row.missing == sorted(set(tokenize_words(row.topic)) - set(words))
        assert row.statements == len(statement_trigrams)
        assert row.supported == sum(
            2 * len(trigrams & source_trigrams) >= len(trigrams)
            for trigrams in statement_trigrams
        )


def parse_tag_at(html, start):
    """Return the tag at `start` and its lowercase name with any leading slash, or two empty strings if there is none."""
    next_char = html[start + 1 : start + 2]
    end = html.find(">", start)
    if (
        html[start] != "<"
        or end < 0
        or not (next_char in "/!" or (next_char.isascii() and next_char.isalpha()))
    ):
        return "", ""
    name_suffix = itertools.takewhile(
        lambda character: character not in " \t\r\n/>", html[start + 2 :]
    )
    return html[start : end + 1], (next_char + "".join(name_suffix)).lower()


def hidden_at(html, start):
    if html.startswith("<!--", start) and "-->" in html[start + 4 :]:
        return html[start : html.index("-->", start + 4) + 3], ""
    opening_tag, name = parse_tag_at(html, start)
    for position in (
        range(start + len(opening_tag), len(html))
        if name in ("script", "style")
        else ()
    ):
        closing_tag, closing_name = parse_tag_at(html, position)
        if closing_name == f"/{name}":
            return html[start:position] + closing_tag, ""
    return "", ""


def block_tag_at(html, start):
    tag, name = parse_tag_at(html, start)
    return (tag if name.removeprefix("/") in BLOCK_TAGS else ""), "\n"


def entity_at(html, start):
    return next(
        (pair for pair in HTML_ENTITIES.items() if html.startswith(pair[0], start)),
        ("", ""),
    )


def extract_text_lines(html):
    for match_at in (
        hidden_at,
        block_tag_at,
        lambda text, start: (parse_tag_at(text, start)[0], ""),
        entity_at,
    ):
        position, cleaned = 0, ""
        while position < len(html):
            matched, replacement = match_at(html, position)
            cleaned += replacement if matched else html[position]
            position += len(matched) or 1
        html = cleaned
    lines = [
        " ".join(find_character_runs(line, lambda character: character not in " \t\r"))
        for line in html.split("\n")
    ]
    return [line for line in lines if line]


def extract_qa_pairs(lines):
    question_starts = [
        line_no for line_no, line in enumerate(lines) if line[:2] in ("Q:", "q:")
    ]
    for pair_no, (start, end) in enumerate(
        itertools.pairwise([*question_starts, len(lines)])
    ):
        answer_start = next(
            (
                line_no
                for line_no in range(start, end)
                if lines[line_no][:2] in ("A:", "a:")
            ),
            end,
        )
        qa_pair = [
            " ".join(part)[2:].strip(" ")
            for part in (lines[start:answer_start], lines[answer_start:end])
        ]
        if all(qa_pair):
            hash_buckets = [
                hashlib.md5(word.encode()).digest()[0]
                for word in tokenize_words(" ".join(qa_pair))
            ]
            yield pair_no, *qa_pair, [
                hash_buckets.count(bucket) for bucket in range(256)
            ]


def test_cleaning_chunking_and_embedding_match_reference(spark):
    html_docs = generate_random_texts(MARKUP_FRAGMENTS, 3)
    pages_df = create_input_df(
        spark,
        "faq_pages",
        [page(page_id, html) for page_id, html in enumerate(html_docs)],
    )
    expected_lines = [extract_text_lines(html) for html in html_docs]
    assert collect_sorted_rows(
        chunking.clean_documents(pages_df), "page_id", "text"
    ) == list(enumerate(map("\n".join, expected_lines)))
    chunks_df = chunking.build_index_rows(pages_df).dropna(subset=["pair_no"])
    expected_pairs = [
        (page_id, *pair)
        for page_id, lines in enumerate(expected_lines)
        for pair in extract_qa_pairs(lines)
    ]
    assert (
        expected_pairs
        and collect_sorted_rows(
            chunks_df, "page_id", "pair_no", "question", "answer", "embedding"
        )
        == expected_pairs
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("<!-- " * 200_000, "<!-- " * 199_999 + "<!--"),
        ("a" + "<!-- " * 200_000 + ">b<script>hidden</script>c", "abc"),
        ("<script>x" * 120_000, "x" * 120_000),
        ("<script " * 60_000 + "</script>" + "x" * 500_000, "x" * 500_000),
        ("<style>" + "</style " * 130_000, "</style " * 129_999 + "</style"),
        ("<p>" + "<p " * 350_000, "<p " * 349_999 + "<p"),
    ],
    ids=[
        "comments",
        "comments, then a script",
        "scripts",
        "script tags",
        "closing tags",
        "paragraph tags",
    ],
)
def test_cleans_large_unclosed_markup_within_time_limit(spark, html, text):
    start_time = time.monotonic()
    matches_expected = (
        chunking.clean_documents(create_input_df(spark, "faq_pages", [page(1, html)]))
        .first()
        .text
        == text
    )
    assert matches_expected and time.monotonic() - start_time < 20
