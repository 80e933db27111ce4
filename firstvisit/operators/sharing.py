"""Events without what identifies a person, for use outside the company."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parameters that hold page addresses.
ADDRESSES = ("page_location", "page_referrer")


def pseudonym(value: Column, key: bytes) -> Column:
    """HMAC-SHA256 of a text as lower-case hex: equal for equal texts, and not to be guessed without ``key``; NULL stays NULL."""
    if not key:
        raise ValueError("the key must not be empty")
    padded = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ mask for b in padded)) for mask in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def shareable(events: DataFrame, key: bytes) -> DataFrame:
    """The same rows with pseudonyms for users and page addresses cut before their query string or fragment."""

    def cut(param: Column) -> Column:
        address = F.regexp_extract(param["value"]["string_value"], r"^[^?#]*", 0)
        return F.when(param["key"].isin(*ADDRESSES), param.withField("value.string_value", address)).otherwise(param)

    return events.withColumns({"user_pseudo_id": pseudonym(F.col("user_pseudo_id"), key), "event_params": F.transform("event_params", cut)})
