"""Column expressions shared by the operators; all run inside the JVM."""

from playpulse.functions.numeric import half_up_pct, ratio_or_zero, to_double
from playpulse.functions.text import strip_space
from playpulse.functions.time import epoch_ms_to_date, epoch_ms_to_ts, ts_to_epoch_ms

__all__ = [
    "epoch_ms_to_date",
    "epoch_ms_to_ts",
    "half_up_pct",
    "ratio_or_zero",
    "strip_space",
    "to_double",
    "ts_to_epoch_ms",
]
