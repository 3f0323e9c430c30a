"""Column expressions for parsing URLs. Missing components are empty strings rather than null."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a top-level domain, or a common second-level suffix under a country-code TLD.
_PUBLIC_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*+)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(text, pattern, 1), F.lit(""))


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and any ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return _lower_ascii(_extract(url, r"://([^/?#]*)"))


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return _extract(url, r"://[^/?#]*([^?#]*)")


def reverse_host(host: Column) -> Column:
    """Reverse host labels so parent domains match by prefix: ``www.example.org`` becomes ``org.example.www.``."""
    return F.concat(
        F.array_join(F.reverse(F.split(_lower_ascii(host), r"\.")), "."), F.lit(".")
    )


def site(url_or_host: Column) -> Column:
    """Extract the host from a URL or hostname, stripping user info, port, trailing dots and leading ``www.``."""
    host = _extract(
        _lower_ascii(url_or_host),
        r"^(?:[^/?#]*?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)",
    )
    return F.rtrim(host, F.lit("."))


def suffix(host: Column) -> Column:
    """Return a host's public suffix, such as ``fr`` or ``co.uk``, or an empty string if it has none."""
    return _extract(host, rf"\.({_PUBLIC_SUFFIX_PATTERN})\z")


def domain(host: Column) -> Column:
    """Return a host's registered domain. IP addresses and hosts without a suffix are returned unchanged."""
    return F.coalesce(
        F.nullif(
            _extract(host, rf"(?:^|\.)([^.]++\.{_PUBLIC_SUFFIX_PATTERN})\z"), F.lit("")
        ),
        host,
    )
