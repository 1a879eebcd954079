"""Column functions for parsing URLs and extracting linked hosts from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotcast.llm.corpus import lower_ascii

# Also match HTML comments and scripts, without capturing a host, so that links inside them are skipped.
_LINK = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+))"""
)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first `://` up to a `/`, `?` or `#`; empty if there is no `://`."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to a `?` or `#`; empty if there is no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def extract_linked_hosts(html: Column) -> Column:
    """Return the distinct hosts referenced by the page's anchor tags."""
    hosts = F.array_remove(F.regexp_extract_all(html, F.lit(_LINK), 1), "")
    return F.array_distinct(F.transform(hosts, lambda host: lower_ascii(host)))
