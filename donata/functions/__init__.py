"""Column expressions shared by the operators."""

from donata.functions.money import count_and_amount, money_sum
from donata.functions.once import evaluate_once
from donata.functions.timeparse import (
    completion_date,
    completion_epoch_micros,
    completion_hour,
    completion_time,
    with_completion_time,
)

__all__ = [
    "completion_date",
    "completion_epoch_micros",
    "completion_hour",
    "completion_time",
    "count_and_amount",
    "evaluate_once",
    "money_sum",
    "with_completion_time",
]
