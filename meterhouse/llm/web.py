"""Column expressions for parsing crawled HTML and URLs. Null or malformed input gives null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract, regexp_replace

# Matches comments, non-prose elements, and then any tag or entity. Unclosed markup matches to the end of the input.
NON_PROSE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|</?[a-z!][^>]*+(?:>|\z)|&#?\w{1,10};"
DECLARED_LANGUAGE_PATTERN = (
    r"(?i)<(?:html\b[^<>]*?\blang|meta\b[^<>]*?content-language[^<>]*?\bcontent)"
    r"""\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)
HOST_PATTERN = r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
# Matches the last two labels, or three under a country-code second-level domain such as co.uk.
DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.\d][^.]*))$"
)
SUFFIX_PATTERN = r"\.([^.\d][^.]*)$"


def visible_text(html: Column) -> Column:
    """Strip markup and boilerplate from a page. The result is approximate, but sufficient for language detection."""
    return regexp_replace(html, NON_PROSE_PATTERN, " ")


def declared_language(html: Column) -> Column:
    """Extract the language code from the ``html`` element or a ``content-language`` tag, without its region."""
    return _extract_lowercase(html, DECLARED_LANGUAGE_PATTERN)


def host_name(url: Column) -> Column:
    return _extract_lowercase(url, HOST_PATTERN)


def registered_domain(host: Column) -> Column:
    return _extract_lowercase(host, DOMAIN_PATTERN)


def address_suffix(host: Column) -> Column:
    return _extract_lowercase(host, SUFFIX_PATTERN)


def _extract_lowercase(text: Column, pattern: str) -> Column:
    return nullif(lower(regexp_extract(text, pattern, 1)), lit(""))
