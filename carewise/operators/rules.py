"""The study's record rules, kept in one place so that every job agrees on them.

The operators take these as parameters; the defaults are the rules of the
return-to-care study over the care-record table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# States whose child ids can be traced across adoption; only their adoptions index the spell study.
STUDY_STATES = [
    "AZ", "FL", "HI", "IN", "KS", "KY", "LA", "MN",
    "MO", "MS", "MT", "NE", "NY", "OR", "TX", "VT",
]

ADOPTION_CODE = 3  # DISREASN value for a discharge to adoption
UNDETERMINED_CODE = 3  # EVERADPT value for "unable to determine"
ADOPTED_BEFORE_CODE = 1  # EVERADPT value for "previously adopted"


@dataclass(frozen=True)
class StudyRules:
    """Column names and codes of the cohort and spell rules.

    Children who do not return are followed until ``censor_age``, or only until
    the year ``study_end`` if that is set and comes first. The return that ends
    a spell is the latest entry after adoption, or the first with ``first_return``.
    """

    entity: str = "StFCID"
    period: str = "FY"
    state: str = "St"
    ever_adopted: str = "EVERADPT"
    reason: str = "DISREASN"
    entered: str = "Entered"
    exited: str = "Exited"
    in_at_end: str = "InAtEnd"
    exit_date: str = "DoDFCDt"
    rights_end_date: str = "TPRDate"
    study_states: list[str] = field(default_factory=lambda: list(STUDY_STATES))
    last_index_period: int = 2010
    censor_age: int = 18
    study_end: int | None = None
    first_return: bool = False

    def undetermined(self) -> Column:
        return F.col(self.ever_adopted) == UNDETERMINED_CODE

    def adopted_before(self) -> Column:
        """Null-safe: a missing code is not 'adopted before'."""
        return F.coalesce(F.col(self.ever_adopted) == ADOPTED_BEFORE_CODE, F.lit(False))

    def not_adoption_exit(self) -> Column:
        """A known discharge reason other than adoption; a missing reason never qualifies."""
        return F.col(self.reason).isNotNull() & (F.col(self.reason) != ADOPTION_CODE)

    def adoption_exit(self) -> Column:
        return F.col(self.reason) == ADOPTION_CODE

    def verified_exit(self) -> Column:
        """An adoption exit that passes the five consistency tests; text is compared untrimmed."""
        return (
            (F.col(self.reason) == ADOPTION_CODE)
            & (F.col(self.in_at_end) == 0)
            & (F.col(self.exited) == 1)
            & (F.col(self.exit_date) != "")
            & (F.col(self.rights_end_date) != "")
        )

    def index_adoption(self) -> Column:
        """Adoption rows that index the spell study, by the reporting state as stored."""
        return (
            F.col(self.state).isin(self.study_states)
            & (F.col(self.period) <= self.last_index_period)
            & (F.col(self.reason) == ADOPTION_CODE)
        )

    def entry(self) -> Column:
        return F.col(self.entered) == 1


DEFAULT_RULES = StudyRules()
