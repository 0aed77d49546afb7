"""PySpark cohort analytics and septic shock risk models for intensive care records."""

from wardlens.records import Records
from wardlens.rules import CORRECTED, ORIGINAL, CodeGroup, ModelSettings, StudyRules
from wardlens.session import get_session

__all__ = [
    "CORRECTED",
    "ORIGINAL",
    "CodeGroup",
    "ModelSettings",
    "Records",
    "StudyRules",
    "get_session",
]
