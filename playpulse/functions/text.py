"""String clean-up."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: every Unicode space (tabs, newlines, no-break
# and ideographic spaces included) plus the separators U+001C to U+001F, the
# same set a Python str.strip() removes.  Spark's trim() only removes spaces.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")
