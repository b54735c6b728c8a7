"""Plan health-screening outreach on Spark by routing invitees to phone calls or SMS."""

from screenreach.errors import OutreachError
from screenreach.session import build_session
from screenreach.settings import ModelSettings, Rules

__all__ = ["ModelSettings", "OutreachError", "Rules", "build_session"]
