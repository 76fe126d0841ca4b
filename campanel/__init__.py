"""Provider-year panels of higher-education statistics, built with PySpark."""

from campanel.session import build_session
from campanel.sources.extracts import Extracts

__all__ = ["Extracts", "build_session"]
