"""Column expressions shared by every model: casts, time handling, keys and money."""

from subscription_warehouse.functions.columns import (
    calendar_parts,
    cast_columns,
    cent_sum,
    cents,
    double_key_text,
    epoch_to_timestamp,
    load_epoch_seconds,
    net_revenue,
    split_expiry,
    stamp_batch,
    strict_long,
    surrogate_key,
    timestamp_key_text,
    utc_date,
    utc_timestamp_ntz,
)

__all__ = [
    "calendar_parts", "cast_columns", "stamp_batch", "cent_sum", "cents", "double_key_text",
    "epoch_to_timestamp", "load_epoch_seconds", "net_revenue", "split_expiry",
    "strict_long", "surrogate_key", "timestamp_key_text", "utc_date", "utc_timestamp_ntz",
]
