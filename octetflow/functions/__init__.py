"""Column expressions shared by the operators: parsing, hashing and counter rules."""

from octetflow.functions.counters import (
    COUNTER_MODULUS,
    POLL_SECONDS,
    corrected_delta,
    rate_mbps,
    reboot_flag,
    utilisation_pct,
    wrap_flag,
)
from octetflow.functions.hashing import row_hash
from octetflow.functions.parsing import (
    normalised_status,
    null_tokens,
    strict_integer,
    utc_timestamp,
    whole_number,
)

__all__ = [
    "COUNTER_MODULUS",
    "POLL_SECONDS",
    "corrected_delta",
    "normalised_status",
    "null_tokens",
    "rate_mbps",
    "reboot_flag",
    "row_hash",
    "strict_integer",
    "utc_timestamp",
    "utilisation_pct",
    "whole_number",
    "wrap_flag",
]
