"""Values that a document store exports as extended JSON.

A value is either written plainly or wrapped in an object that names its type, such as
``{"$numberLong": "5"}``. Arguments are columns of JSON text; results are null where the text
has another form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _inside(raw: Column, wrapper: str) -> Column:
    return F.get_json_object(raw, f"$['{wrapper}']")


def object_id(raw: Column) -> Column:
    return F.coalesce(_inside(raw, "$oid"), F.when(~F.startswith(F.ltrim(raw), F.lit("{")), raw))


def whole_number(raw: Column) -> Column:
    text = F.coalesce(_inside(raw, "$numberLong"), _inside(raw, "$numberInt"), raw)
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), text.try_cast("long"))


def moment(raw: Column) -> Column:
    """ISO 8601 text, or milliseconds since 1970, in a ``$date`` or plainly as text."""
    inner = _inside(raw, "$date")
    millis = F.coalesce(_inside(inner, "$numberLong"), F.when(inner.rlike("^-?[0-9]+$"), inner)).try_cast("long")
    return F.coalesce(F.timestamp_millis(millis), F.coalesce(inner, raw).try_cast("timestamp"))
