"""Column builders: predicates over raw export text and value parsers."""

from roadlens.functions.predicates import (
    NOT_A_LICENCE,
    TWO_WHEELER_STYLES,
    has_insurance,
    is_alcohol_positive,
    is_car,
    is_dead_male,
    is_exact_driver,
    is_known,
    is_leaving_scene,
    is_licensed,
    is_loose_driver,
    is_normalised_driver,
    is_two_wheeler,
    is_unsafe_speed,
    normalised,
)
from roadlens.functions.values import NA, damage_level, fill_missing, whole_number

__all__ = [
    "NA",
    "NOT_A_LICENCE",
    "TWO_WHEELER_STYLES",
    "damage_level",
    "fill_missing",
    "has_insurance",
    "is_alcohol_positive",
    "is_car",
    "is_dead_male",
    "is_exact_driver",
    "is_known",
    "is_leaving_scene",
    "is_licensed",
    "is_loose_driver",
    "is_normalised_driver",
    "is_two_wheeler",
    "is_unsafe_speed",
    "normalised",
    "whole_number",
]
