"""Parse pages, query strings and referrers from URIs. Values are not percent-decoded."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtimeline.functions.text import substring_after

START_PAGE = "index"

# Matches referrers on the site's own hosts. The capture group is the URI of the referring page.
INTERNAL_REFERRER_PATTERN = r"https://[^/]*\.example(/.*)"


def uri_path(uri: Column) -> Column:
    """Return the URI path without the leading slash or query string."""
    return F.substr(F.substring_index(uri, "?", 1), F.lit(2))


def split_uri(uri: Column) -> dict[str, Column]:
    """Split a URI into `page` (`index` for the root) and `param` (query string, possibly empty)."""
    path = uri_path(uri)
    return {
        "page": F.when(path == "", START_PAGE).otherwise(path),
        "param": substring_after(uri, "?"),
    }


def referring_page(
    referrer: Column, internal_pattern: str = INTERNAL_REFERRER_PATTERN
) -> Column:
    """Return the page of an internal referrer, or null for any other referrer."""
    uri = F.regexp_extract(referrer, rf"(?s)^{internal_pattern}\z", 1)
    return F.when(uri != "", split_uri(uri)["page"])


def referrer_host(referrer: Column) -> Column:
    """Return the lowercase host of an HTTP(S) referrer, `(none)` if null, otherwise `(other)`."""
    host = F.regexp_extract(referrer, r"(?i)^https?://([^/:?#]*)", 1)
    lowercase_host = F.translate(
        host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return (
        F.when(host.isNull(), "(none)")
        .when(host == "", "(other)")
        .otherwise(lowercase_host)
    )
