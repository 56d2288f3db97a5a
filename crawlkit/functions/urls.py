"""URL validation and the merge-key rule, as JVM-side column expressions.

Validation checks, in order, and reports the first failure:
``null``, ``too_long`` (over 2,048 characters), ``whitespace`` (any Unicode
whitespace anywhere), ``scheme`` (not http:// or https://, any case) and
``no_host`` (empty text between :// and the first /, ?, # or :).

The key rule: drop the fragment, lowercase scheme and authority, drop :80 for
http and :443 for https, turn an empty path into ``/``, drop empty query parts
and ``utm_*`` parameters, sort the rest by code point and rejoin with ``&``.
Path case, percent escapes, trailing slashes and ``www.`` are kept because they
can name different pages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlkit.functions.text import WS_CLASS

MAX_URL_CHARS = 2048


def reject_reason(url: Column) -> Column:
    """The first failed check of ``url``, or null for a usable http(s) URL."""
    host = F.regexp_extract(url, r"^(?i)https?://([^/?#:]*)", 1)
    return (
        F.when(url.isNull(), F.lit("null"))
        .when(F.length(url) > MAX_URL_CHARS, F.lit("too_long"))
        .when(url.rlike(WS_CLASS), F.lit("whitespace"))
        .when(~url.rlike(r"^(?i)https?://"), F.lit("scheme"))
        .when(host == "", F.lit("no_host"))
    )


def url_key(url: Column) -> Column:
    """The merge key of a valid URL (see the module docstring)."""
    no_frag = F.regexp_replace(url, r"(?s)#.*$", "")
    scheme = F.lower(F.regexp_extract(no_frag, r"^([A-Za-z][A-Za-z0-9+.-]*)://", 1))
    rest = F.regexp_extract(no_frag, r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://(.*)$", 1)
    raw_auth = F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1))
    authority = (
        F.when((scheme == "http") & raw_auth.endswith(":80"), F.regexp_replace(raw_auth, ":80$", ""))
        .when((scheme == "https") & raw_auth.endswith(":443"), F.regexp_replace(raw_auth, ":443$", ""))
        .otherwise(raw_auth)
    )
    path_query = F.regexp_extract(rest, r"(?s)^[^/?]*(.*)$", 1)
    path = F.regexp_extract(path_query, r"(?s)^([^?]*)", 1)
    path = F.when(path == "", F.lit("/")).otherwise(path)
    has_query = path_query.contains("?")
    query = F.regexp_extract(path_query, r"(?s)^[^?]*\?(.*)$", 1)
    params = F.filter(
        F.split(query, "&", -1),
        lambda p: (p != "") & ~F.lower(p).startswith("utm_"),
    )
    joined = F.array_join(F.array_sort(params), "&")
    query_part = F.when(has_query & (F.size(params) > 0), F.concat(F.lit("?"), joined)).otherwise(F.lit(""))
    return F.concat(scheme, F.lit("://"), authority, path, query_part)


def key_host(key: Column) -> Column:
    """Host of a URL key: its authority without any port (already lowercase)."""
    authority = F.regexp_extract(key, r"^[a-z][a-z0-9+.-]*://([^/?]*)", 1)
    return F.regexp_replace(authority, r":[^:@\]]*$", "")


def key_target(key: Column) -> Column:
    """The part of a URL key from the path on (path plus query)."""
    return F.regexp_extract(key, r"(?s)^[a-z][a-z0-9+.-]*://[^/?]*(.*)$", 1)


def key_path(key: Column) -> Column:
    """The path of a URL key, without the query."""
    return F.regexp_extract(key, r"(?s)^[a-z][a-z0-9+.-]*://[^/?]*([^?]*)", 1)
