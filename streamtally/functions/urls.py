"""URL normalisation, web host and root domain as native column expressions.

Host extraction is done with regular expressions rather than `parse_url`,
which rejects spaces in paths and hosts with '_' or non-ASCII letters that
browsers record. Rules:

* normalise: trim white space (Unicode included); leave '' as is; prefix
  'https://' unless the text contains '://' or starts, case-sensitively,
  with one of the non-web prefixes below;
* host: only http and https URLs; the authority runs to the first '/', '?'
  or '#'; user info up to the last '@' is dropped; a bracketed (IPv6) host
  and IPv4 literals give null; the rest is lower-cased with outer dots
  stripped, null when empty;
* root domain: the last non-empty dot-separated label of the host.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes that mark a URL as already complete, compared case-sensitively.
NON_WEB_PREFIXES = ["about:", "chrome:", "edge:", "brave:", "file:"]

# White space as Python's str.strip sees it: Unicode white space plus the ASCII separators 0x1C-0x1F.
_WS = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim leading and trailing white space, Unicode spaces and tabs included."""
    return F.regexp_replace(_c(c), _WS, "")


def normalize_url(url: Column | str) -> Column:
    u = strip_ws(F.coalesce(_c(url), F.lit("")))
    complete = u.contains("://")
    for p in NON_WEB_PREFIXES:
        complete = complete | u.startswith(p)
    return F.when(u == "", F.lit("")).when(complete, u).otherwise(F.concat(F.lit("https://"), u))


def url_hostname(url: Column | str) -> Column:
    """Lower-cased web host of a URL (after normalize_url), or null."""
    u = F.regexp_replace(normalize_url(url), r"[\t\r\n]", "")
    scheme = F.lower(F.regexp_extract(u, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1))
    rest = F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://(.*)$", 1)
    web = scheme.isin("http", "https") & F.regexp_like(u, F.lit(r"^[A-Za-z][A-Za-z0-9+.\-]*://"))
    authority = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    hostport = F.regexp_replace(authority, r"^.*@", "")
    host = F.lower(F.regexp_extract(hostport, r"^([^:]*)", 1))
    host = F.regexp_replace(host, r"^\.+|\.+$", "")
    return (F.when(~web, F.lit(None).cast("string"))
            .when(hostport.startswith("["), F.lit(None).cast("string"))
            .when(host == "", F.lit(None).cast("string"))
            .when(F.regexp_like(host, F.lit(_IPV4)), F.lit(None).cast("string"))
            .otherwise(host))


def root_domain(url: Column | str) -> Column:
    """Last non-empty label of the URL's web host, or null."""
    host = url_hostname(url)
    label = F.regexp_extract(host, r"([^.]+)\.*$", 1)
    return F.when(host.isNull() | (label == ""), F.lit(None).cast("string")).otherwise(label)
