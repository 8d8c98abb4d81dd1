"""Host, path and query-parameter extraction from URL text, as Column expressions.

These work on bare text: a URL needs no scheme, the port stays in the host,
and parameters are plain substring matches without decoding (``id`` also
hits ``uid=``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading schemes removed before splitting a URL.
SCHEME_PATTERN = r"^(http://|https://|android-app://)"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _parts(field, group: int) -> Column:
    """Host (1) or path (2) of a URL; each ends at the query."""
    return F.regexp_extract(F.regexp_replace(_c(field), SCHEME_PATTERN, ""), r"^([^/?]*)(?:/([^?]*))?", group)


def url_host(field) -> Column:
    """What stands before the first '/' or '?', after removing the scheme."""
    return _parts(field, 1)


def url_path(field) -> Column:
    """What stands between the host's '/' and the query, '#fragment' included.

    '' when only a query follows the host. A bare host is its own path.
    """
    bare = F.regexp_replace(_c(field), SCHEME_PATTERN, "")
    return F.when(bare.rlike("[/?]"), _parts(field, 2)).otherwise(bare)


def url_parameter(field, name: str) -> Column:
    """What follows the first ``name=`` up to '&'; NULL when absent or empty."""
    return F.nullif(F.regexp_extract(_c(field), rf"\Q{name}=\E([^&]*)", 1), F.lit(""))


def add_url_parts(df: DataFrame, url_col: str, params: list[str]) -> DataFrame:
    """Add url_host, url_path and one ``param_<name>`` column per parameter."""
    return df.select("*", url_host(url_col).alias("url_host"), url_path(url_col).alias("url_path"),
                     *[url_parameter(url_col, p).alias(f"param_{p}") for p in params])
