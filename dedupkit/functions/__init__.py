"""Column expressions shared by the operators and jobs."""

from dedupkit.functions.fingerprint import row_fingerprint, fingerprint_parts
from dedupkit.functions.ordering import newest_first, oldest_first
from dedupkit.functions.text import (
    ACTION_TYPES,
    nfc,
    normalized_email,
    normalized_token,
    phone_key,
    strip_edges,
    text_form,
    url_page,
)
from dedupkit.functions.time import seconds_between, utc_bucket_start, utc_date, utc_hour_start, week_start

__all__ = [
    "ACTION_TYPES",
    "fingerprint_parts",
    "newest_first",
    "nfc",
    "normalized_email",
    "normalized_token",
    "oldest_first",
    "phone_key",
    "row_fingerprint",
    "seconds_between",
    "strip_edges",
    "text_form",
    "url_page",
    "utc_bucket_start",
    "utc_date",
    "utc_hour_start",
    "week_start",
]
