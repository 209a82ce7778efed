"""Names for columns that an operator adds for itself."""

from pyspark.sql import DataFrame


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, behind as many underscores as it takes to differ from all columns of ``frame``."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
