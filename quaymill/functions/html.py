"""Extract plain text from HTML, preserving line structure."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAME_END = r"(?=[\s/>])"
_TAG_SUFFIX = rf"{_NAME_END}[^>]*+>"
HIDDEN_ELEMENTS = ("script", "style")
HIDDEN_CONTENT = (
    rf"(?is)<!--.*?-->|<({'|'.join(HIDDEN_ELEMENTS)}){_TAG_SUFFIX}.*?</\1{_TAG_SUFFIX}"
)
LINE_BREAKING_TAG = rf"(?i)</?(?:p|div|br|li|h[1-6]){_TAG_SUFFIX}"
ANY_TAG = r"<[A-Za-z/!][^>]*+>"

# Per markup type, map the regex that follows "<" to a regex for the longest page prefix where it is still closed.
_ANY_MARKUP = {"": ".*>"}
_HIDING_MARKUP = {
    "!--": ".*(?=-->)",
    **{
        name + _NAME_END: f".*>(?=[^>]*+>)(?=[^>]*?</{name}{_NAME_END})"
        for name in HIDDEN_ELEMENTS
    },
}
_ESCAPE = "\x01"
_ESCAPED_ESCAPE = "\x01a"
_DISARMED = "\x01b"

# HTML entities to decode. The ampersand comes last to avoid double decoding.
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}


def _escape_unclosed_markup(
    html: Column | str, markup_patterns: Mapping[str, str]
) -> Column:
    """Replace the "<" of all unclosed markup with a placeholder.

    Otherwise a regex would scan the rest of the page from each occurrence, which takes quadratic time.
    """
    html = F.replace(html, F.lit(_ESCAPE), F.lit(_ESCAPED_ESCAPE))
    for opening, closed_prefix in markup_patterns.items():
        unclosed_pattern = (
            rf"(?is)((?:\A(?:{closed_prefix})?+|\G(?!\A)).*?)<(?={opening})"
        )
        html = F.regexp_replace(html, unclosed_pattern, f"$1{_DISARMED}")
    return html


def _unescape_markup(html: Column) -> Column:
    return F.replace(
        F.replace(html, F.lit(_DISARMED), F.lit("<")),
        F.lit(_ESCAPED_ESCAPE),
        F.lit(_ESCAPE),
    )


def html_to_text(html: Column | str) -> Column:
    """Extract visible text, one line per paragraph, heading or list item, collapsing spaces and blank lines."""
    text = _unescape_markup(
        F.regexp_replace(
            _escape_unclosed_markup(html, _HIDING_MARKUP), HIDDEN_CONTENT, ""
        )
    )
    text = F.regexp_replace(
        _escape_unclosed_markup(text, _ANY_MARKUP), LINE_BREAKING_TAG, "\n"
    )
    text = _unescape_markup(F.regexp_replace(text, ANY_TAG, ""))
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    text = F.regexp_replace(text, r"[ \t\r]{2,}|[\t\r]", " ")
    text = F.regexp_replace(text, r" ?\n[ \n]*", "\n")
    return F.btrim(text, F.lit(" \n"))
