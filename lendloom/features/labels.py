"""Application target label: 1 is default, 0 is non-default, and any other value is unknown."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TARGET = "target"


def is_labelled() -> Column:
    """Return whether the outcome of an application is known."""
    return F.col(TARGET).isin(0, 1)


def is_default() -> Column:
    """Return whether the applicant defaulted."""
    return F.col(TARGET) == 1


def outcome_aggregates() -> dict[str, Column]:
    """Return aggregates for the application, labelled and default counts, and the default rate."""
    labelled_count = F.count_if(is_labelled())
    default_count = F.count_if(is_default())
    return {
        "application_count": F.count("*"),
        "labelled_count": labelled_count,
        "default_count": default_count,
        "default_rate": F.try_divide(default_count, labelled_count),
    }
