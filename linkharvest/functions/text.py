"""Scalar column expressions shared by the jobs. All run inside the JVM (no Python per row)."""

from __future__ import annotations

import hashlib
from itertools import islice

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as JavaScript's \s sees it: ASCII space characters, Unicode space separators and
# the byte-order mark.
JS_SPACE = r"[\s\p{Z}\x{FEFF}]"
JS_NON_SPACE = r"[^\s\p{Z}\x{FEFF}]"


def split_on_space(col: Column | str) -> Column:
    """Pieces of a string between runs of white space, empty pieces removed (Python ``str.split()``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(F.coalesce(c, F.lit("")), r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]+"), lambda x: x != F.lit(""))


def url_quote_plain(col: Column | str) -> Column:
    """Percent-encode UTF-8 bytes, leaving ASCII letters, digits and ``_ . -`` as they are.

    ``url_encode`` keeps letters, digits and ``. - * _`` and writes a space as ``+``; turning
    ``+`` into ``%20`` and ``*`` into ``%2A`` gives the plain form.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.replace(F.url_encode(c), F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A"))


def url_quote_component(col: Column | str) -> Column:
    """Percent-encode like JavaScript's ``encodeURIComponent``.

    Letters, digits and ``- _ . ! ~ * ' ( )`` stay unescaped; everything else becomes UTF-8
    percent escapes.
    """
    c = F.col(col) if isinstance(col, str) else col
    out = F.replace(F.url_encode(c), F.lit("+"), F.lit("%20"))
    for escaped, plain in (("%21", "!"), ("%7E", "~"), ("%27", "'"), ("%28", "("), ("%29", ")")):
        out = F.replace(out, F.lit(escaped), F.lit(plain))
    return out


def iso_millis(epoch_ms: Column | str) -> Column:
    """Epoch milliseconds rendered as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC (session zone UTC)."""
    c = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return F.date_format(F.timestamp_millis(c), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def http_date(ts: Column | str) -> Column:
    """A timestamp as an HTTP date, ``EEE, dd MMM yyyy HH:mm:ss GMT`` (session zone UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "EEE, dd MMM yyyy HH:mm:ss 'GMT'")


def epoch_millis(ts: Column | str) -> Column:
    """A timestamp as whole epoch milliseconds."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c)


def trim_space(col: Column | str) -> Column:
    """Strip leading and trailing white space, including CR and LF, which ``trim`` keeps."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$", "")


def rtrim_space(col: Column | str) -> Column:
    """Strip trailing white space, including CR and LF."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[\s\p{Z}\x{FEFF}]+$", "")


#: lengths of the groups of hex digits in a record id
UUID_GROUPS = (8, 4, 4, 4, 12)


def sha1_urn(data: bytes) -> str:
    """``<urn:uuid:...>`` from the first 32 hex digits of SHA-1 of ``data``."""
    digits = iter(hashlib.sha1(data).hexdigest())
    return f"<urn:uuid:{'-'.join(''.join(islice(digits, n)) for n in UUID_GROUPS)}>"


def uuid_from_sha1(text: Column) -> Column:
    """:func:`sha1_urn` of a text column."""
    digits = F.sha1(F.encode(text, "UTF-8"))
    groups = [F.substring(digits, 1 + sum(UUID_GROUPS[:k]), n) for k, n in enumerate(UUID_GROUPS)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def json_value(text: Column) -> Column:
    """``text`` as a variant if it is one JSON value and nothing else, otherwise null. Of repeated
    keys the last counts."""
    # the parser stops after the first value; whatever follows it would have to close both an array
    # and an object to pass unseen
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(in_object.isNotNull(), F.try_variant_get(in_array, "$[0]", "variant"))


def json_object(text: Column) -> Column:
    """:func:`json_value` if it is an object, otherwise null."""
    value = json_value(text)
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), value)


def string_field(value: Column, path: str) -> Column:
    """A string-typed JSON field of a variant, null when missing, JSON null or not a string."""
    kind = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(kind == F.lit("STRING"), F.try_variant_get(value, path, "string"))


# ASCII white space: what byte-string strip() removes.
ASCII_SPACE = r"[ \t\n\r\x0B\f]"


def ascii_trim(col: Column | str) -> Column:
    """Strip leading and trailing ASCII white space only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"^{ASCII_SPACE}+|{ASCII_SPACE}+$", "")


def ascii_rtrim(col: Column | str) -> Column:
    """Strip trailing ASCII white space only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"{ASCII_SPACE}+$", "")
