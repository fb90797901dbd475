"""The four settings that define a recommendation run."""

import warnings
from dataclasses import dataclass

NORMS = ("l1", "l2")
SIMPLE = "simple"
WEIGHTED = "weighted_log1p"
RUN_NAME_FORMAT = "run-n%d-k%d-%s-%s"


@dataclass(frozen=True)
class Settings:
    """Parameters for neighbour selection and recommendation scoring.

    Attributes:
        n_neighbors: Size of a song's neighbourhood, including the song itself. At 1 or less
            there are no neighbours and all users get the popularity fallback.
        k: Length of a recommendation list.
        norm: Norm used to normalize song vectors. Cosine similarity is scale-invariant, so this
            is validated and recorded but never affects the results.
        score_policy: ``simple`` sums similarities; ``weighted_log1p`` weights each by
            ln(1 + plays of the heard song). Any other value warns and is treated as ``simple``.
    """

    n_neighbors: int = 5
    k: int = 5
    norm: str = "l2"
    score_policy: str = SIMPLE

    def __post_init__(self) -> None:
        if self.norm not in NORMS:
            raise ValueError(f"norm must be one of {NORMS}, not {self.norm!r}")
        if self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")
        if self.score_policy not in (SIMPLE, WEIGHTED):
            message = f"unknown score policy {self.score_policy!r} acts as {SIMPLE!r}"
            warnings.warn(message, stacklevel=3)

    @property
    def others(self) -> int:
        """Number of neighbours per song, excluding the song itself."""
        return max(self.n_neighbors - 1, 0)

    @property
    def weighted(self) -> bool:
        return self.score_policy == WEIGHTED

    @property
    def run_name(self) -> str:
        return RUN_NAME_FORMAT % (
            self.n_neighbors,
            self.k,
            self.norm,
            self.score_policy,
        )


DEFAULTS = Settings()
PLAY_WEIGHTED = Settings(n_neighbors=7, k=5, norm="l1", score_policy=WEIGHTED)

# The three configurations that an experiment suite compares.
STANDARD_RUNS = (Settings(n_neighbors=3, k=3), DEFAULTS, PLAY_WEIGHTED)
