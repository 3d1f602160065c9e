"""Column expressions for parsing the URLs and HTML of web pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailclock.llm.columns import lower_ascii

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# An unclosed comment or element matches to the end of the input, which keeps matching linear-time.
_COMMENT_PATTERN = r"<!--.*?(?:-->|\z)"
_ELEMENT_PATTERN = r"<({})\b.*?(?:</\1\s*>|\z)"


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group_index), F.lit(""))


def url_host(url: Column | str) -> Column:
    """Return the host (after the first ``://``, up to ``/``, ``?`` or ``#``), A-Z lowercased, or ''."""
    return lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Return the path (after the host, up to ``?`` or ``#``), or '' if there is none."""
    return _extract_url_part(url, 2)


def url_query(url: Column | str) -> Column:
    """Return the query string (from the leading ``?`` up to ``#``), or '' if there is none."""
    return _extract_url_part(url, 3)


def normalise_host(host: Column | str) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(host, r"(?s)^.*@|\.?(?::\d*+)?\z", "")


def extract_start_tags(html: Column | str, *tag_names: str) -> Column:
    """Return the start tags with the given names, ignoring comments, scripts and styles."""
    markup = F.regexp_replace(
        html, f"(?is){_ELEMENT_PATTERN.format('script|style')}|{_COMMENT_PATTERN}", ""
    )
    return F.regexp_extract_all(
        markup, F.lit(rf"(?i)<(?:{'|'.join(tag_names)})\s[^<>]*+>"), 0
    )


def extract_attribute(tag: Column, name: str) -> Column:
    """Return the value of a start tag's quoted or unquoted attribute, or '' if it is absent."""
    value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*+=\s*+("[^"]*"|'[^']*'|[^\s>]*)""", 1
    )
    return F.regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")


def extract_visible_text(html: Column | str) -> Column:
    """Approximate the visible text: strip tags, entities, comments, scripts, styles, navs and footers."""
    boilerplate_pattern = _ELEMENT_PATTERN.format("script|style|nav|footer")
    return F.regexp_replace(
        html, rf"(?is){boilerplate_pattern}|{_COMMENT_PATTERN}|<[^<>]*+>|&#?\w++;", " "
    )
