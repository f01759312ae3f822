"""Hosts and sort keys of URLs, as native expressions that accept any text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host, port, and path with query; the scheme, user and fragment are passed over.
_URL_PATTERN = (
    r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]+)(:\d+)?([^#]*)"
)
_PLACEHOLDER_URI = "about:invalid"


def extract_host(url: Column | str) -> Column:
    """The host in lower case; null if the URL has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(""))


def target_uri(url: Column | str) -> Column:
    """A URL fit for a header line: spaces escaped, control characters dropped, and 'about:invalid' for none."""
    cleaned = F.regexp_replace(
        F.replace(F.trim(url), F.lit(" "), F.lit("%20")), r"[\x00-\x1F\x7F]", ""
    )
    return F.coalesce(F.nullif(cleaned, F.lit("")), F.lit(_PLACEHOLDER_URI))


def reverse_host(host: Column) -> Column:
    """'WWW.News.example.org' as 'org,example,news', under which a domain and its subdomains sort together."""
    return F.array_join(
        F.reverse(
            F.split(F.regexp_replace(F.lower(host), r"^www\d*\.|\.$", ""), r"\.")
        ),
        ",",
    )


def url_key(uri: Column | str) -> Column:
    """The index key of a `target_uri`, such as 'org,example)/a?b=1'; one without a host is its own key.

    URLs that differ only in scheme, 'www', default port, fragment or the case of the host share a key.
    """
    host, port, rest = (F.regexp_extract(uri, _URL_PATTERN, part) for part in (1, 2, 3))
    origin = F.concat(reverse_host(host), F.regexp_replace(port, "^:(80|443)$", ""))
    return F.when(host == "", F.concat(uri)).otherwise(
        F.concat(origin, F.lit(")/"), F.regexp_replace(rest, "^/", ""))
    )
