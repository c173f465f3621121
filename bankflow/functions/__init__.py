"""Column helpers shared by the operators."""

from bankflow.functions.columns import (calendar_days, clean_phone, clock, hash_int, hash_unit,
                                        luhn_valid, ntz_micros, percent_of,
                                        strip_space)

__all__ = ["calendar_days", "clean_phone", "clock", "hash_int", "hash_unit", "luhn_valid",
           "ntz_micros", "percent_of", "strip_space"]
