"""URL normalisation for page and referrer reports, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme://authority, then the rest; used to case-fold only scheme and host.
_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)(.*)$"


def page_path(url: str | Column) -> Column:
    """URL cut at the first '?' or '#', with scheme and host lower-cased.

    The path keeps its case. A URL without a scheme is only cut.
    """
    col = F.col(url) if isinstance(url, str) else url
    cut = F.regexp_extract(col, r"^([^?#]*)", 1)
    origin = F.regexp_extract(cut, _ORIGIN, 1)
    rest = F.regexp_extract(cut, _ORIGIN, 2)
    return F.when(col.isNull(), None).when(origin != "", F.concat(F.lower(origin), rest)).otherwise(cut)


def url_host(url: str | Column) -> Column:
    """Host of a URL, lower-cased and without user info or port; '' when it has none."""
    col = F.col(url) if isinstance(url, str) else url
    authority = F.regexp_extract(col, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    without_user = F.regexp_replace(authority, r"^.*@", "")
    # Bracketed IPv6 hosts keep their colons; otherwise drop a trailing :port.
    host = F.when(
        without_user.startswith("["), F.regexp_extract(without_user, r"^(\[[^\]]*\])", 1)
    ).otherwise(F.regexp_replace(without_user, r":[0-9]*$", ""))
    return F.when(col.isNull(), None).otherwise(F.lower(host))
