"""URL authority and the country label derived from it, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading control characters and blanks, an optional scheme, then '//' and the
# authority up to the first '/', '?' or '#'.
AUTHORITY_PATTERN = r"^[\x00-\x20]*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"
HAS_AUTHORITY_PATTERN = r"^[\x00-\x20]*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//"


def url_domain(url: Column) -> Column:
    """Authority of ``url`` with every lower-case 'www.' removed.

    NULL for a NULL or empty URL and for an authority with an unbalanced
    '[' or ']'; '' when the URL has no '//' authority. Case, port and user
    information are kept.
    """
    authority = F.regexp_extract(url, AUTHORITY_PATTERN, 1)
    unbalanced = authority.contains("[") != authority.contains("]")
    return (
        F.when(url.isNull() | (url == ""), F.lit(None).cast("string"))
        .when(~url.rlike(HAS_AUTHORITY_PATTERN), F.lit(""))
        .when(unbalanced, F.lit(None).cast("string"))
        .otherwise(F.replace(authority, F.lit("www."), F.lit("")))
    )


def domain_country(domain: Column) -> Column:
    """Upper-cased last dot-separated label of ``domain``, port included.

    NULL when the domain is NULL, empty or has no dot. The label is not
    checked against any country list.
    """
    return F.when(domain.contains("."), F.upper(F.substring_index(domain, ".", -1)))
