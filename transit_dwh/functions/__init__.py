"""Column expressions shared by the operators (all built-in, JVM-side)."""

from transit_dwh.functions.columns import (
    END_OF_TIME,
    START_OF_TIME,
    calendar_columns,
    differs,
    exact_mean,
    time_sk,
)
