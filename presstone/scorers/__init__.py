"""Pluggable sentiment scorers that return a reply for each prompt."""

from presstone.scorers.base import FunctionScorer, Scorer, as_scorer
from presstone.scorers.hosted import HostedModel
from presstone.scorers.offline import RecordedReplies, WordListScorer

__all__ = [
    "FunctionScorer",
    "HostedModel",
    "RecordedReplies",
    "Scorer",
    "WordListScorer",
    "as_scorer",
]
