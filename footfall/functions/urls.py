"""URL parsing helpers. Unlike ``parse_url``, these tolerate the malformed URLs that clients send."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    translate,
    when,
)


def url_host(url: Column) -> Column:
    """Extract the host after the first ``://`` and lowercase its ASCII letters. Return null if there is no ``://``."""
    host = when(url.contains("://"), regexp_extract(url, "://([^/?#:]*)", 1))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_parameter(url: Column, name: str) -> Column:
    """Return the first value of a query parameter without decoding it, or null if the parameter is absent."""
    pattern = rf"\A[^?#]*+\?(?:[^#]*?&)??{re.escape(name)}=([^&#]*)"
    return when(url.contains(name), get(regexp_extract_all(url, lit(pattern), 1), 0))


def strip_query_and_fragment(url: Column) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(url, "#", 1), "?", 1)
