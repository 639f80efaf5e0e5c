"""Column expressions for URL parsing and canonicalisation that tolerate malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    substr,
    substring_index,
    trim,
    when,
)

from meterhouse.llm.documents import ascii_lower

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|fbclid|gclid)(=|$)"
_DEFAULT_PORTS = {"http": 80, "https": 443}


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Lowercases the scheme and host, removes the default port, fragment and tracking parameters, replaces an empty
    path with `/`, and sorts the remaining query parameters.
    """
    scheme = lower(trim(substring_index(url, "://", 1)))
    origin = concat(scheme, lit("://"), url_host(url))
    for scheme_name, port in _DEFAULT_PORTS.items():
        origin = regexp_replace(origin, f"^({scheme_name}://.*):{port}$", "$1")
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    base_url = concat(origin, lit("/"), substr(url_path(url), lit(2)))
    return when(_extract_url_part(url, 1) != "", concat_ws("?", base_url, query))


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
