"""Parsing of out-of-stock service responses.

A successful response body is a JSON array of ``{"product_id": <int>, "date":
"YYYY-MM-DD"}`` objects.  A call is usable only when its HTTP status is 200 and the
body is one complete array.  The body is parsed as the first of two elements of an
array that ends with a marker: an error object, text cut off mid-way, or anything after
the body's array then leaves no array of exactly two.  Elements are parsed one by one, so
one of another kind does not take the others with it.  Spacing does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_SCHEMA = "struct<product_id:bigint,date:string>"
STRICT = {"allowSingleQuotes": "false"}

REASON_STATUS = "http_status"
REASON_BODY = "malformed_body"


def parsed_items(body: Column | str) -> Column:
    """The body's array of items, or NULL when the body is not one complete array."""
    b = F.col(body) if isinstance(body, str) else body
    parts = F.from_json(F.concat(F.lit("["), b, F.lit(',"end"]')), "array<string>", STRICT)
    whole = (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == "end") & b.rlike(r"^\s*\[")
    items = F.from_json(F.when(whole, F.get(parts, F.lit(0))), "array<string>", STRICT)
    return F.transform(items, lambda x: F.from_json(x, ITEM_SCHEMA, STRICT))


def is_complete_array(body: Column | str) -> Column:
    return parsed_items(body).isNotNull()


def rejection_reason(status: Column | str, body: Column | str) -> Column:
    """NULL for an accepted call, else why it was set aside."""
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when(s.isNull() | (s != 200), F.lit(REASON_STATUS))
        .when(~F.coalesce(is_complete_array(body), F.lit(False)), F.lit(REASON_BODY))
    )
