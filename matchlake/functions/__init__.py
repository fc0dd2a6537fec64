"""Column expressions shared by the jobs: text parsing, time, hashing, ranking."""

from matchlake.functions.parse import (
    decimal_number,
    fixture_id_from_key,
    is_decimal_text,
    iso_instant,
    percent_number,
    starts_with_finished,
    trimmed,
    whole_number,
)
from matchlake.functions.nested import nested_element, only_fields
from matchlake.functions.rows import competition_rank, first_per_key, md5_bucket

__all__ = [
    "competition_rank",
    "decimal_number",
    "first_per_key",
    "fixture_id_from_key",
    "is_decimal_text",
    "iso_instant",
    "md5_bucket",
    "nested_element",
    "only_fields",
    "percent_number",
    "starts_with_finished",
    "trimmed",
    "whole_number",
]
