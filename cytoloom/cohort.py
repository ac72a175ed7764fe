"""Cohort filters for selecting samples and assigning them to the responder or non-responder arm."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

# Values of `response` that assign a subject to an arm. Any other value belongs to neither arm.
RESPONDER = "yes"
NON_RESPONDER = "no"

# The sample type of the routine blood draw.
BLOOD = "PBMC"

CRITERIA = ("condition", "treatment", "sample_type")


@dataclass(frozen=True)
class Cohort:
    """Exact-match filter criteria for samples. ``None`` matches any value, including null."""

    condition: str | None = None
    treatment: str | None = None
    sample_type: str | None = None
    baseline_time: int = 0

    def meets(self, criterion: str) -> Column:
        """Return whether a row has the required value for one of the :data:`CRITERIA`."""
        required = getattr(self, criterion)
        return lit(True) if required is None else col(criterion) == required

    def matches(self) -> Column:
        """Return whether a row meets all criteria. Time and response are ignored."""
        return (
            self.meets("condition")
            & self.meets("treatment")
            & self.meets("sample_type")
        )

    def at_baseline(self) -> Column:
        """Return whether a row was sampled at the cohort's baseline time."""
        return col("time_from_treatment_start") == self.baseline_time


# The default cohort for all analyses.
STUDY_COHORT = Cohort(condition="melanoma", treatment="miraclib", sample_type=BLOOD)


def has_known_response() -> Column:
    """Return whether the subject is either a responder or a non-responder."""
    return col("response").isin(RESPONDER, NON_RESPONDER)


def is_responder() -> Column:
    """Return whether the subject is a responder, or null if the response is null."""
    return col("response") == RESPONDER


def arm_label() -> Column:
    """Return the arm label used in reports, or null if the response belongs to neither arm."""
    return when(is_responder(), "responder").when(
        col("response") == NON_RESPONDER, "non-responder"
    )
