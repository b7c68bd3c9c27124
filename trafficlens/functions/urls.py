"""URL and address columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Static-asset suffixes (case-sensitive, at the very end of the path) and the
# line-break characters that also make a request count as an asset.
STATIC_ASSET_PATTERN = r"\.(css|js|png|ico|woff)\z|[\n\r\x{85}\x{2028}\x{2029}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_url(uri) -> Column:
    """The request URI up to its first '?'; null stays null."""
    return F.substring_index(_col(uri), "?", 1)


def is_static_asset(url) -> Column:
    """True for asset paths that dashboards leave out."""
    return _col(url).rlike(STATIC_ASSET_PATTERN)


def host_of_address(addr) -> Column:
    """``ip:port`` up to its last ':'; an address without ':' as it is."""
    a = _col(addr)
    tail = F.substring_index(a, ":", -1)
    cut = a.substr(F.lit(1), F.length(a) - F.length(tail) - F.lit(1))
    return F.when(F.instr(a, ":") > 0, cut).otherwise(a)


def referer_path(referer) -> Column:
    """Path of a referring page: scheme and host removed, query cut."""
    stripped = F.regexp_replace(_col(referer), r"^https?://[^/]*", "")
    return F.substring_index(stripped, "?", 1)
