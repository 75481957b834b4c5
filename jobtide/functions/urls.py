"""Resolve links and derive the URL keys that identify postings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.binding import bind

URL_KEY_LENGTH = 255

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*:"
# Groups: scheme, authority, path, and the query with the fragment (RFC 3986, appendix B).
_URL_PARTS = rf"(?s)\A({_SCHEME})?(//[^/?#]*)?([^?#]*)(.*)"


def url_key(url: Column | str) -> Column:
    """Return a stored posting's unique key: the first 255 code points of its URL, lowercased."""
    return F.lower(F.substring(url, 1, URL_KEY_LENGTH))


def page_url(url: Column | str) -> Column:
    """Strip the URL fragment, so that links to comments map to their containing page."""
    return F.substring_index(url, "#", 1)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments of a path against the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    normalized_path = F.regexp_replace(path, r"(?<![^/])(\.\.?)\z", "$1/")
    segments = F.split(F.regexp_replace(normalized_path, r"\A/", ""), "/")
    return F.when(path == "", "").otherwise(
        F.aggregate(segments, F.lit(""), apply_segment)
    )


def resolve_link(href: Column, base_url: Column) -> Column:
    """Resolve ``href`` against the scheme and host of ``base_url``, following RFC 3986.

    Links that start with ``http`` are returned unchanged.
    """
    scheme, authority, path, suffix = (
        F.regexp_extract(href, _URL_PARTS, i) for i in (1, 2, 3, 4)
    )
    base_scheme, base_authority = (
        F.regexp_extract(base_url, _URL_PARTS, i) for i in (1, 2)
    )
    origin = (
        F.when(scheme != "", F.concat(scheme, authority))
        .when(href.startswith("//"), F.concat(base_scheme, authority))
        .otherwise(F.concat(base_scheme, base_authority))
    )
    return (
        F.when(href.rlike(rf"\A(?:http|{_SCHEME}(?!/))"), href)
        .when(
            href.rlike(r"(?s)\A(?!.*/\.)/(?!/)"),
            F.concat(base_scheme, base_authority, href),
        )
        .otherwise(F.concat(origin, bind(path, _remove_dot_segments), suffix))
    )
