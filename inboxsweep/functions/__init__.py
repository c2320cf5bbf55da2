"""Column expressions.  Each takes and returns ``Column`` objects and runs
inside Spark's generated code; none of them is a Python UDF."""

from inboxsweep.functions.status import (
    classify_attempt, decode_status, label_http_error, outcome_to_ledger, status_defaults,
)
from inboxsweep.functions.text import (
    card_location, card_name, card_url, clean_profile_name, full_name, normalize_profile_url,
    trim_unicode, utf16_length,
)
