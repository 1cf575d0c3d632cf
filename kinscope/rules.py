"""Business constants for the account model and configuration for the feature build."""

from dataclasses import dataclass
from datetime import datetime
from typing import Literal

# Codes used in the source tables.
VERIFIED = 1
NO_PARENT = 0
STATUS_NONE = 0
STATUS_LAPSED = 2
MODE_RECORDED = 1
MODE_LIVE = 2
STAGE_INVITED = 0

# Payments not in the base currency are divided by the exchange rate.
BASE_CURRENCY = 0
EXCHANGE_RATE = 85

# Login recency is measured relative to AS_OF. Each edge is a bucket's lower bound, in days.
AS_OF = datetime(2024, 6, 10, 11, 24, 30)
RECENCY_EDGES = (0, 30, 90, 180, 365)
RECENCY_BUCKETS = tuple(range(len(RECENCY_EDGES)))
OLDEST_RECENCY_BUCKET = RECENCY_BUCKETS[-1]

# Company size bands, smallest first.
SIZE_BANDS = ("1-25", "26-100", "101-500", "500-1000", "More than 1000")

EMBEDDING_WIDTH = 32
NUM_NEIGHBORS = 5

# Scores equal to TIE_DIGITS decimal places are tied. Output is rounded to SCORE_DIGITS places.
TIE_DIGITS = 9
SCORE_DIGITS = 4


@dataclass(frozen=True)
class FeatureRules:
    """Configuration for building the feature table.

    as_of: the timezone-naive reference timestamp for login recency.
    clamp_negative: whether to clamp negative wallet balances to 0.
    invitation_join: "outer" counts invitations for all accounts, "left" only for accounts with
        recorded interviews.
    inherit_child_login: whether a root account inherits the latest login of its direct sub-accounts.
    """

    as_of: datetime = AS_OF
    exchange_rate: float = EXCHANGE_RATE
    clamp_negative: bool = True
    invitation_join: Literal["outer", "left"] = "outer"
    inherit_child_login: bool = False

    def __post_init__(self) -> None:
        if self.invitation_join not in ("outer", "left"):
            raise ValueError(
                f"invitation_join is 'outer' or 'left', not {self.invitation_join!r}"
            )


DEFAULT_RULES = FeatureRules()
VARIANT_RULES = FeatureRules(clamp_negative=False, invitation_join="left")
