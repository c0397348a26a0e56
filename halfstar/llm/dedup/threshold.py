"""The arithmetic of a Jaccard threshold, in whole numbers so that the boundary is exact."""

from dataclasses import dataclass
from fractions import Fraction


@dataclass(frozen=True)
class Threshold:
    """The similarity `numerator / denominator` from which two sets link."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError(
                f"the similarity must be above 0 and at most 1, not {similarity}"
            )
        return cls(*Fraction(similarity).limit_denominator().as_integer_ratio())

    def links(self, overlap, size, other_size):
        """Whether sets of these sizes link; for numbers, arrays and columns alike."""
        return (
            overlap * self.denominator >= (size + other_size - overlap) * self.numerator
        )

    def min_overlap(self, size: int, other_size: int) -> int:
        """The least overlap at which sets of these sizes link."""
        return -(
            -(size + other_size) * self.numerator // (self.numerator + self.denominator)
        )

    def min_size(self, size: int) -> int:
        """The size of the smallest set that can link with one of `size`."""
        return -(-size * self.numerator // self.denominator)
