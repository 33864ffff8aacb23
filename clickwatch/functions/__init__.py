"""Column functions shared by the operators: JSON fields, times, addresses, text."""

from clickwatch.functions.json import (
    is_json_object, object_fields, object_without_keys, json_field_text,
)
from clickwatch.functions.times import (
    MAX_EPOCH_SECONDS, epoch_seconds, epoch_seconds_utc, epoch_text_to_seconds,
    floor_to, last_header_text,
)
from clickwatch.functions.addresses import id_to_ip

__all__ = [
    "MAX_EPOCH_SECONDS", "epoch_seconds", "epoch_seconds_utc",
    "epoch_text_to_seconds", "floor_to", "id_to_ip",
    "is_json_object", "json_field_text", "last_header_text", "object_fields",
    "object_without_keys",
]
