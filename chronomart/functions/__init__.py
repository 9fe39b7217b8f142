"""Column builders shared by the warehouse jobs."""

from chronomart.functions.columns import (
    address_label,
    calendar_columns,
    convert_currency,
    date_id,
    date_to_utc_instant,
    gross_line_amount,
    instant_to_local,
    month_bucket,
    namespaced_key,
    net_line_amount,
    order_line_key,
    source_id_fallback,
    source_priority,
    surrogate_key,
    timestamp_text,
    typed_null,
    version_id,
)

__all__ = [
    "address_label",
    "calendar_columns",
    "convert_currency",
    "date_id",
    "date_to_utc_instant",
    "gross_line_amount",
    "instant_to_local",
    "month_bucket",
    "namespaced_key",
    "net_line_amount",
    "order_line_key",
    "source_id_fallback",
    "source_priority",
    "surrogate_key",
    "timestamp_text",
    "typed_null",
    "version_id",
]
