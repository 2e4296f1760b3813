"""PySpark analytics, feeds and registers over a school network's student-information data."""

from cohortflow.session import build_session
from cohortflow.sources.school import School

__all__ = ["School", "build_session"]
