"""Row-key construction for wide-column tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_suffix(unique_id: Column | str) -> Column:
    """Eight lower-case hex digits derived from a unique integer id.

    Multiplying by an odd constant modulo 2^32 is a bijection, so ids less than 2^32
    apart always get distinct suffixes, while consecutive ids get scattered ones (no
    hot spot at the end of the key space).  A reload of the same record yields the same
    key, so reloading adds no rows.
    """
    scrambled = F.pmod(F.pmod(_col(unique_id).cast("long"), F.lit(1 << 32)) * F.lit(1640531527), F.lit(1 << 32))
    return F.lower(F.lpad(F.hex(scrambled), 8, "0"))


def composite_row_key(fields: list[Column | str], suffix: Column | None = None) -> Column:
    """Field promotion: ``f1#f2#...#fn#`` followed by an optional suffix; NULL fields become ''."""
    parts = [F.coalesce(_col(f).cast("string"), F.lit("")) for f in fields]
    key = F.concat(F.concat_ws("#", *parts), F.lit("#"))
    return F.concat(key, suffix) if suffix is not None else key


def salt_bucket(key: Column | str, buckets: int = 16) -> Column:
    """A bucket 0..buckets-1 that depends on the key alone."""
    return F.pmod(F.xxhash64(_col(key)), F.lit(buckets)).cast("int")


def salted_row_key(key: Column | str, buckets: int = 16) -> Column:
    """``NN#key``: the salt bucket as two decimal digits before the unchanged key."""
    return F.concat(F.lpad(salt_bucket(key, buckets).cast("string"), 2, "0"), F.lit("#"), _col(key))


# Dotted-quad IPv4 literal.
_IPV4 = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}\z"

# Host of an absolute http or https address, after any user name; IPv6 literals with brackets.
_HTTP_HOST = r"^(?i:https?)://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:\[\]\s]+)"


def url_host(url: Column | str) -> Column:
    """Lower-cased host of an absolute http(s) URL, without port; NULL otherwise.

    Bracketed IPv6 literals keep their brackets.
    """
    host = F.regexp_extract(_col(url), _HTTP_HOST, 1)
    return F.when(host != "", F.lower(host))


def reverse_domain_key(host: Column | str) -> Column:
    """Host labels in reverse order (``a.b.example`` -> ``example.b.a``); IP literals unchanged."""
    h = _col(host)
    is_ip = h.rlike(_IPV4) | h.startswith("[")
    return F.when(is_ip, h).otherwise(F.array_join(F.reverse(F.split(h, r"\.")), "."))


def key_prefix_filter(fields: list[str], prefix: str, separator: str = "#") -> Column:
    """A predicate on the key's source columns implied by ``key.startswith(prefix)``.

    For a composite key ``f1#f2#...#`` the prefix ``a#b#c`` means ``f1 = a``,
    ``f2 = b`` and ``f3`` starting with ``c``.  A field that holds the separator
    itself may cover several parts of the prefix, so it only has to start with its
    part and a separator.  Unlike a filter on the computed key, these comparisons
    reach the Parquet scan and can skip row groups.  Apply the key filter as well
    for the exact result.
    """
    *whole, last = prefix.split(separator)
    cond = F.col(fields[len(whole)]).startswith(last) if len(whole) < len(fields) and last else F.lit(True)
    for name, value in reversed(list(zip(fields, whole))):
        c = F.col(name)
        equal = (c.isNull() | (c == "")) if value == "" else (c == value)
        cond = (equal & cond) | c.startswith(value + separator)
    return cond
