"""Structured Streaming jobs: loading arriving files and keeping answers current."""
from roadlens.streaming.live import (
    start_charged_two_wheelers,
    start_male_fatality_crashes,
    start_vehicle_colour_counts,
)
from roadlens.streaming.sources import read_stream, state_partitions, table_schema

__all__ = [
    "read_stream",
    "start_charged_two_wheelers",
    "start_male_fatality_crashes",
    "start_vehicle_colour_counts",
    "state_partitions",
    "table_schema",
]
