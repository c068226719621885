"""Column expressions shared by the operators; all are built-in Spark functions."""

from pageflow.functions.parsing import (
    parse_date, parse_metric, safe_ratio, utc_date, hour_start, epoch_micros,
)
from pageflow.functions.names import (
    landing_file_name, landing_name_parts, LANDING_NAME_PATTERN,
)

__all__ = [
    "parse_date", "parse_metric", "safe_ratio", "utc_date", "hour_start",
    "epoch_micros", "landing_file_name", "landing_name_parts",
    "LANDING_NAME_PATTERN",
]
